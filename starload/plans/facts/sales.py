"""The append-only fact table of sale lines, partitioned by month of sale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starload.functions.dates import truncate_to_day, month_partition_value
from starload.functions.measures import line_measures
from starload.model.retail import FACT_SALES, SALES, STAGING_TABLES
from starload.model.schema import Table
from starload.operators.bloom import filter_possible_matches
from starload.operators.dedup import range_partitioner, find_new_distinct_rows
from starload.operators.numbering import assign_row_numbers
from starload.operators.skew import split_into_bounded_scans
from starload.plans.deliveries import StagedAppends
from starload.plans.feeds import deduplicate_sales
from starload.plans.upserts import collect_partition_values
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.warehouse import Commit, Snapshot, Warehouse

STAGED_FACTS = StagedAppends(STAGING_TABLES[FACT_SALES], FACT_SALES)
BACKLOG_BATCH = "backlog"

# The extra columns spread rows with a skewed or null timestamp across several range partitions.
SALES_TIME_PARTITIONING = range_partitioner("sales_timestamp", *SALES.columns)


def sales_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each delivery's new sale lines with gapless line numbers and their value, cost and margin.

    Each line is stored once, with its earliest load date, and is never updated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        load_dates = stage_new_lines(commit, InputReader(spark, data_dir).feed(SALES))
    for load_date in load_dates:
        with warehouse.commit() as commit:
            STAGED_FACTS.append(commit, load_date, batch=load_date.isoformat())
    return warehouse.read(FACT_SALES)


def stage_new_lines(commit: Commit, sales: DataFrame) -> list[date]:
    """Write the lines of `sales` missing from the fact table to `STAGED_FACTS`, and return their load dates.

    The whole backlog is deduplicated, numbered and written at once. Line numbers continue from the stored maximum,
    so deliveries must be appended in order, and restaged if other facts are appended first.
    """
    with scratch_scope():
        new_lines = materialize(
            find_new_lines(commit, FACT_SALES, sales).sortWithinPartitions("load_date")
        )
        return STAGED_FACTS.write(
            commit, build_fact_rows(new_lines, _max_line_number(commit)), sale_month()
        )


def append_backlog(commit: Commit, lines: DataFrame) -> None:
    """Append the new rows in `lines` to the fact table as a single batch.

    `lines` must be deduplicated and read from whole files, each sorted by load date. On the initial load every row
    is new, so rows are numbered without repartitioning and staging is skipped.
    """
    if not commit.locations(FACT_SALES):
        commit.append(
            FACT_SALES,
            build_fact_rows(lines, after=0),
            BACKLOG_BATCH,
            partition_by=sale_month(),
        )
        return
    for load_date in stage_new_lines(commit, lines):
        STAGED_FACTS.append(commit, load_date, BACKLOG_BATCH)


def find_new_lines(snapshot: Snapshot, table: Table, sales: DataFrame) -> DataFrame:
    """Return the distinct lines of `sales` that are not in `table`, range-partitioned by sales timestamp.

    The table scan is pruned to the months present in `sales`, and only stored lines that may match are shuffled.
    """
    if not (stored_months := list(snapshot.partitions(table))):
        return deduplicate_sales(sales, SALES_TIME_PARTITIONING)
    overlapping_sales = sales.filter(sale_month().isin(stored_months))
    stored_df = snapshot.read(
        table, partitions=collect_partition_values(overlapping_sales, sale_month())
    )
    candidates = filter_possible_matches(stored_df, overlapping_sales, SALES.columns)
    return find_new_distinct_rows(
        sales,
        candidates,
        SALES.columns,
        arrival="load_date",
        layout=SALES_TIME_PARTITIONING,
    )


def build_fact_rows(materialized_df: DataFrame, after: int) -> DataFrame:
    """Add measures, the load time and line numbers starting at `after` + 1 to sale lines.

    `materialized_df` must be read from whole files, each sorted by load date.
    """
    numbered_df = assign_row_numbers(
        split_into_bounded_scans(materialized_df),
        "sales_line_number",
        after,
        order=["load_date"],
    )
    return numbered_df.withColumns(
        {**line_measures(), "update_time": col("load_date").cast("timestamp_ntz")}
    )


def sale_month() -> Column:
    return month_partition_value(truncate_to_day("sales_timestamp"))


def _max_line_number(snapshot: Snapshot) -> int:
    """Return the highest stored line number. Numbers increase monotonically, so only the latest batch is read."""
    batches = snapshot.batches(FACT_SALES)
    return (
        snapshot.read(FACT_SALES, batches[-1])
        .agg(F.max("sales_line_number"))
        .first()[0]
        if batches
        else 0
    )
