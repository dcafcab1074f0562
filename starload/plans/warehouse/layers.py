"""Create and reset the five warehouse layers and their tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starload.model.retail import (
    AUDIT_RULES,
    CORE_TABLES,
    CUSTOMER_QUARANTINE,
    DIMENSIONS,
    DURABLE_LAYERS,
    FEEDS,
)
from starload.model.schema import Table
from starload.operators.frames import create_literal_df, union_all
from starload.plans.landing.files import FILE_REGISTER, REJECTED_RECORDS
from starload.plans.parallel import run_concurrently
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Commit, Snapshot, Warehouse

# These tables describe the landing tables, so they must be truncated with them. They are created on first use.
AUXILIARY_LANDING_TABLES = (
    FILE_REGISTER,
    REJECTED_RECORDS,
    *(feed.working_copy for feed in FEEDS),
)


def create_warehouse_layers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the warehouse, load the input tables and reset it. Return row counts before and after the reset."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reset(warehouse)
    input_tables = (
        *(feed.landing for feed in FEEDS),
        AUDIT_RULES,
        *DIMENSIONS,
        CUSTOMER_QUARANTINE,
    )
    with warehouse.commit() as commit:
        run_concurrently(
            spark,
            *(
                partial(commit.replace, table, inputs.table(table))
                for table in input_tables
            ),
        )
    counts_before_df = count_table_rows(warehouse, CORE_TABLES, "rows_before")
    reset(warehouse)
    return counts_before_df.join(
        count_table_rows(warehouse, CORE_TABLES, "rows_after"), ["layer", "table_name"]
    )


def create_missing_tables(commit: Commit) -> None:
    for table in CORE_TABLES:
        commit.create(table)


def reset(warehouse: Warehouse) -> None:
    """Create missing tables and truncate the non-durable layers. The mart and the audit rules are preserved."""
    with warehouse.commit() as commit:
        create_missing_tables(commit)
        for table in (*CORE_TABLES, *AUXILIARY_LANDING_TABLES):
            if commit.has(table) and table.layer not in DURABLE_LAYERS:
                commit.clear(table)


def count_table_rows(
    snapshot: Snapshot, tables: Iterable[Table], count_column: str
) -> DataFrame:
    """Return each table's row count in the snapshot as (layer, table_name, `count_column`)."""
    table_names = {table: (table.layer, table.name) for table in tables}
    row_marker_dfs = (
        snapshot.read(table).select(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(1).alias("row"),
        )
        for table, (layer, name) in table_names.items()
    )
    # Add a placeholder row per table so that empty tables still appear in the result.
    placeholder_df = create_literal_df(
        snapshot.spark, list(table_names.values()), "layer string, table_name string"
    )
    return (
        union_all([*row_marker_dfs, placeholder_df])
        .groupBy("layer", "table_name")
        .agg(count("row").alias(count_column))
    )
