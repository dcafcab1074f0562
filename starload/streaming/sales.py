"""Streaming sales pipelines. Deduplication state never expires, so duplicates are dropped however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starload.functions.dates import (
    truncate_to_day,
    truncate_to_hour,
    month_partition_value,
)
from starload.functions.measures import (
    line_measures,
    margin,
    money_total,
    sales_value,
    total,
)
from starload.model.retail import FACT_SALES, LIVE_LAYER, SALES
from starload.model.schema import Table, bigint, money, timestamp
from starload.operators.frames import cached, union_all
from starload.plans.facts.sales import build_fact_rows, sale_month
from starload.plans.upserts import upsert_partitions
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Warehouse
from starload.streaming.flow import MicroBatchPipeline, deduplicate_stream

LIVE_FACTS = Table(LIVE_LAYER, "fact_sales", FACT_SALES.fields)
LINE_COUNTER_KEY = "stream/sales_facts/lines"
HOURLY_SALES = Table(
    LIVE_LAYER,
    "hourly_sales",
    (
        timestamp("hour_start"),
        bigint("line_count"),
        bigint("units"),
        money("sales_value", 38),
        money("margin", 38),
    ),
)


def stream_sales_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream sales into the fact table, appending each line exactly once."""
    warehouse = build_fact_pipeline(
        Warehouse(spark, warehouse_dir), InputReader(spark, data_dir).stream(SALES)
    ).drain()
    return warehouse.read(LIVE_FACTS).select(
        "sales_line_number", *SALES.columns, *line_measures()
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate line count, units, sales value and margin by hour of sale."""
    sales_df = InputReader(spark, data_dir).stream(SALES)
    return (
        build_hourly_sales_pipeline(Warehouse(spark, warehouse_dir), sales_df)
        .drain()
        .read(HOURLY_SALES)
    )


def build_fact_pipeline(
    warehouse: Warehouse, sales_df: DataFrame
) -> MicroBatchPipeline:
    """Build a pipeline that appends deduplicated lines with their measures, numbered after the stored maximum."""

    def append_facts(commit: Commit, batch: DataFrame) -> None:
        max_line_number = commit.progress(LINE_COUNTER_KEY, 0)
        facts_df = build_fact_rows(
            materialize(batch.sortWithinPartitions("load_date")), after=max_line_number
        )
        appended_df = commit.append(LIVE_FACTS, facts_df, partition_by=sale_month())
        commit.record_progress(LINE_COUNTER_KEY, max_line_number + appended_df.count())

    return MicroBatchPipeline(
        "sales_facts",
        warehouse,
        deduplicate_stream(sales_df, SALES.columns, "load_date"),
        append_facts,
    )


def build_hourly_sales_pipeline(
    warehouse: Warehouse, sales_df: DataFrame
) -> MicroBatchPipeline:
    """Build a pipeline that adds deduplicated lines to the hourly totals, skipping lines with a null timestamp."""
    deduplicated_df = deduplicate_stream(
        sales_df.filter(col("sales_timestamp").isNotNull()), SALES.columns, "load_date"
    )
    increments_df = deduplicated_df.select(
        truncate_to_hour("sales_timestamp").alias("hour_start"),
        lit(1).alias("line_count"),
        col("quantity").alias("units"),
        sales_value().alias("sales_value"),
        margin().alias("margin"),
    )

    def upsert_hourly_totals(commit: Commit, batch: DataFrame) -> None:
        with cached(_add_up(batch)) as hourly_df:
            upsert_partitions(
                commit,
                HOURLY_SALES,
                month_partition_value(truncate_to_day("hour_start")),
                hourly_df,
                _add_up,
            )

    return MicroBatchPipeline(
        "hourly_sales", warehouse, increments_df, upsert_hourly_totals
    )


def _add_up(*parts: DataFrame) -> DataFrame:
    count_aggs = (total(name).alias(name) for name in ("line_count", "units"))
    amount_aggs = (money_total(name).alias(name) for name in ("sales_value", "margin"))
    return union_all(parts).groupBy("hour_start").agg(*count_aggs, *amount_aggs)
