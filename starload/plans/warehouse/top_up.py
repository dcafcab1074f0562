"""Load late-arriving CSV files into an existing warehouse. Cost scales with the new files, not the backlog."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, replace, unhex

from starload.functions.hashing import change_hash
from starload.model.retail import FEEDS
from starload.model.schema import Table
from starload.operators.frames import create_empty_df, union_all
from starload.operators.rules import RuleCatalog
from starload.plans.landing.files import land_inbox
from starload.plans.warehouse.backlog import LOADED_TABLES, BacklogLoad
from starload.plans.warehouse.layers import count_table_rows
from starload.sources.warehouse import Snapshot, Warehouse


def warehouse_top_up(
    warehouse: Warehouse,
    inbox_dir: str,
    catalog: RuleCatalog,
    load_date: date,
    line_sep: str = "\n",
) -> DataFrame:
    """Ingest and load only the new files in `inbox_dir` under `load_date`, even if that delivery is already complete.

    Ingestion and loading share one commit, so the file register also tracks what is loaded and resubmitting a file is
    a no-op. Deduplication and uniqueness checks cover only the new rows. The audit log, quarantine and fact tables
    receive only rows they do not already contain. Returns each table's before, after and replaced row counts.
    """
    loader = BacklogLoad.checked(warehouse.spark, catalog)
    old_snapshot = warehouse.as_of(warehouse.version)
    with warehouse.commit() as commit:
        landing_results = land_inbox(commit, inbox_dir, load_date, line_sep)
        feeds = {feed: landing_results[feed].rows for feed in FEEDS}
        if not all(df.isEmpty() for df in feeds.values()):
            loader.apply(commit, feeds, datetime.combine(load_date, time()))

    replaced_df = union_all(
        _get_removed_row_hashes(old_snapshot, warehouse, table).select(
            lit(table.name).alias("table_name")
        )
        for table in LOADED_TABLES
    )
    return (
        count_table_rows(old_snapshot, LOADED_TABLES, "rows_before")
        .join(
            count_table_rows(warehouse, LOADED_TABLES, "rows_after"),
            ["layer", "table_name"],
        )
        .join(
            replaced_df.groupBy("table_name").agg(count("*").alias("rows_replaced")),
            "table_name",
            "left",
        )
        .fillna(0, ["rows_replaced"])
        .drop("layer")
    )


def _get_removed_row_hashes(
    old_snapshot: Snapshot, new_snapshot: Snapshot, table: Table
) -> DataFrame:
    """Return the hash of each row removed between two snapshots. Only 16-byte hashes are shuffled, not full rows.

    Files are immutable, so if the table still has all its directories, no rows were removed and the scan is skipped.
    """
    row_hash = unhex(replace(change_hash(*table.columns), lit("-"))).alias("row_hash")
    if set(old_snapshot.locations(table)) <= set(new_snapshot.locations(table)):
        return create_empty_df(new_snapshot.spark, table).select(row_hash)
    return (
        old_snapshot.read(table)
        .select(row_hash)
        .exceptAll(new_snapshot.read(table).select(row_hash))
    )
