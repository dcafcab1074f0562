"""Approximate profiling for feeds too large to profile exactly."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from starload.functions.columns import none_null
from starload.functions.dates import truncate_to_day
from starload.functions.measures import LINE_AMOUNT_TYPE, sales_value
from starload.model.retail import CUSTOMERS, FEEDS, MART_LAYER, SALES
from starload.model.schema import Table, bigint, binary, day
from starload.operators.sketches import (
    estimate_column_cardinalities,
    distinct_sketch,
    find_frequent_values,
    estimate_integer_quantiles,
    merged_distinct_estimate,
)
from starload.plans.feeds import union_feed_results
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse

PERCENTILES = (1, 25, 50, 75, 99)

# Columns used as shuffle keys by joins and uniqueness checks.
SHUFFLE_KEYS = {
    SALES: ("customer_id", "product_id", "order_id"),
    CUSTOMERS: ("customer_id", "email", "phone_number"),
}

DAILY_BUYER_SKETCHES = Table(
    MART_LAYER,
    "daily_buyer_sketches",
    (day("day"), bigint("row_count"), binary("buyers")),
)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct non-null values in every feed column, scanning each feed once."""
    inputs = InputReader(spark, data_dir)
    return union_feed_results(
        {
            feed: estimate_column_cardinalities(inputs.feed(feed), feed.columns)
            for feed in FEEDS
        }
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and merge them to estimate distinct buyers per day, month, quarter and year."""
    sales = (
        InputReader(spark, data_dir)
        .feed(SALES)
        .filter(none_null(["customer_id", "sales_timestamp"]))
    )
    daily_sketches = sales.groupBy(truncate_to_day("sales_timestamp").alias("day")).agg(
        count("*").alias("row_count"), distinct_sketch("customer_id").alias("buyers")
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        return estimate_buyers_by_period(
            commit.replace(DAILY_BUYER_SKETCHES, daily_sketches)
        )


def approx_line_value_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of sales line value per delivery. Each estimate is an observed value, not interpolated."""
    sales = (
        InputReader(spark, data_dir)
        .feed(SALES)
        .withColumn("cents", (sales_value() * 100).cast("bigint"))
    )
    quantiles = estimate_integer_quantiles(sales, ["load_date"], "cents", percentiles)
    return quantiles.withColumn(
        "estimate", (col("estimate") * Decimal("0.01")).cast(LINE_AMOUNT_TYPE)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, threshold_divisor: int = 200
) -> DataFrame:
    """Find hot keys, including placeholders, in at least 1/`threshold_divisor` of their column's non-null rows."""
    inputs = InputReader(spark, data_dir)
    hot_keys = union_feed_results(
        {
            feed: find_frequent_values(inputs.feed(feed), keys, threshold_divisor)
            for feed, keys in SHUFFLE_KEYS.items()
        }
    )
    return hot_keys.withColumnsRenamed({"value": "key_value", "rows": "rows_estimate"})


def estimate_buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by period, so a customer who buys on several days of a period is counted once."""
    period_starts = {
        "day": col("day"),
        **{grain: trunc("day", grain) for grain in ("month", "quarter", "year")},
    }
    periods = daily_sketches.withColumns(period_starts).unpivot(
        ["row_count", "buyers"], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        merged_distinct_estimate("buyers").alias("buyers_estimate"),
    )
