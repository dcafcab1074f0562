"""A summary of sales per day and product, maintained incrementally rather than recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload.functions.dates import parse_date_key, month_partition_value
from starload.functions.measures import money_total, sales_value, total
from starload.model.retail import MART_LAYER, SALES, STAGE_LAYER
from starload.model.schema import Table, bigint, day, money
from starload.operators.frames import union_all
from starload.plans.deliveries import StagedAppends
from starload.plans.facts.sales import find_new_lines, sale_month
from starload.plans.upserts import upsert_partitions
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Commit, Warehouse

GRAIN = ("sales_date_key", "product_id")

DAILY_SUMMARY = Table(
    MART_LAYER,
    "daily_product_sales",
    (
        *SALES.delivered.pick(*GRAIN),
        bigint("line_count"),
        bigint("units"),
        money("sales_value", 38),
        day("first_load_date"),
        day("last_load_date"),
    ),
)

# Lines already included in the summary (used to detect duplicates), and staged lines waiting to be aggregated.
COUNTED_LINES = Table(MART_LAYER, "daily_product_sales_lines", SALES.delivered.fields)
PENDING_LINES = StagedAppends(
    Table(STAGE_LAYER, COUNTED_LINES.name, COUNTED_LINES.fields), COUNTED_LINES
)


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each delivery's new lines into the daily summary.

    Late-arriving lines update the row for their sale date; duplicates are ignored.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        new_lines = find_new_lines(
            commit, COUNTED_LINES, InputReader(spark, data_dir).feed(SALES)
        )
        load_dates = PENDING_LINES.write(commit, new_lines, sale_month())
    for load_date in load_dates:
        with warehouse.commit() as commit:
            _upsert_daily_summary(
                commit,
                PENDING_LINES.append(commit, load_date, batch=load_date.isoformat()),
            )
    return warehouse.read(DAILY_SUMMARY)


def _upsert_daily_summary(commit: Commit, lines: DataFrame) -> None:
    increments = lines.select(
        *GRAIN,
        lit(1).alias("line_count"),
        col("quantity").alias("units"),
        sales_value().alias("sales_value"),
        col("load_date").alias("first_load_date"),
        col("load_date").alias("last_load_date"),
    )
    upsert_partitions(
        commit,
        DAILY_SUMMARY,
        month_partition_value(parse_date_key("sales_date_key")),
        increments,
        _add_up,
        GRAIN,
    )


def _add_up(stored: DataFrame, increments: DataFrame) -> DataFrame:
    return (
        union_all([stored, increments])
        .groupBy(*GRAIN)
        .agg(
            total("line_count").alias("line_count"),
            total("units").alias("units"),
            money_total("sales_value").alias("sales_value"),
            F.min("first_load_date").alias("first_load_date"),
            F.max("last_load_date").alias("last_load_date"),
        )
    )
