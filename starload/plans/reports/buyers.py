"""Customer reports. Each pre-aggregates sales to one row per customer to avoid skew from high-volume customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    grouping,
    lit,
    months_between,
    trunc,
    unix_date,
)

from starload.functions.columns import none_null
from starload.functions.dates import truncate_to_day
from starload.functions.measures import money_total, sales_value, total
from starload.model.retail import SALES
from starload.operators.quantiles import compute_ntile_boundaries
from starload.plans.current import get_current_profiles
from starload.plans.feeds import deduplicate_sales
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize

SEGMENT_ATTRIBUTES = ("customer_band", "income_level", "customer_occupation_category")
TOP_SCORE = 5


def profile_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyer counts and sales over a cube of customer band, income level and occupation.

    `grouped_by` has one character per attribute: '1' if the row is grouped by it, '0' if it is rolled up.
    """
    inputs = InputReader(spark, data_dir)
    grouped_by = concat(
        *((1 - grouping(name)).cast("string") for name in SEGMENT_ATTRIBUTES)
    )
    return (
        deduplicate_sales(inputs.feed(SALES))
        .groupBy("customer_id")
        .agg(count("*").alias("lines"), F.sum(sales_value()).alias("value"))
        .join(get_current_profiles(inputs, *SEGMENT_ATTRIBUTES), "customer_id", "left")
        .cube(*SEGMENT_ATTRIBUTES)
        .agg(
            grouped_by.alias("grouped_by"),
            count("customer_id").alias("buyers"),
            total("lines").alias("line_count"),
            money_total("value").alias("sales_value"),
        )
        .select(
            "grouped_by", *SEGMENT_ATTRIBUTES, "buyers", "line_count", "sales_value"
        )
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 (worst) to 5 on recency, frequency and monetary value (RFM), using exact quintiles."""
    rfm_df = compute_rfm_metrics(InputReader(spark, data_dir).feed(SALES))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "value_score": col("sales_value"),
    }
    boundaries = compute_ntile_boundaries(rfm_df, metrics, TOP_SCORE)

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > boundary).cast("int") for boundary in boundaries[name]),
            lit(1),
        )

    return rfm_df.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into cohorts by first purchase month and compute each cohort's monthly retention rate."""
    sales = InputReader(spark, data_dir).feed(SALES)
    purchases = sales.filter(
        none_null(["customer_id", "sales_timestamp"]) & (col("quantity") > 0)
    )
    # The collected set is bounded: at most one entry per calendar month, regardless of purchase volume.
    months = collect_set(trunc(truncate_to_day("sales_timestamp"), "month"))
    activity = (
        purchases.groupBy("customer_id")
        .agg(months.alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    with_cohort_size = activity.withColumn(
        "cohort_size", expr("max(active_customers) OVER (PARTITION BY cohort_month)")
    )
    return with_cohort_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Return each buyer's recency in days (relative to the latest sale overall), distinct order count and sales."""
    buyers = materialize(
        deduplicate_sales(sales.filter(none_null(["customer_id", "sales_timestamp"])))
        .groupBy("customer_id")
        .agg(
            F.max(truncate_to_day("sales_timestamp")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            money_total(sales_value()).alias("sales_value"),
        )
    )
    latest_sale_day = lit(buyers.agg(F.max(unix_date("last_day"))).first()[0]).cast(
        "int"
    )
    recency = (latest_sale_day - unix_date("last_day")).alias("recency_days")
    return buyers.select("customer_id", recency, "order_count", "sales_value")
