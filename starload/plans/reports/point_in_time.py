"""Point-in-time reports that join sales to customer attributes as of the time of sale.

A customer's state is their latest record at or before that time. Ties prefer a stored dimension version, then the
greatest attribute values. Stored end dates and active flags are ignored as unreliable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from starload.functions.measures import money_total, sales_value, total
from starload.model.retail import (
    CUSTOMER_TRACKED_COLUMNS,
    CUSTOMERS,
    SALES,
    SALES_PRODUCT_KEY,
)
from starload.operators.dedup import max_per_key, min_per_key
from starload.operators.frames import union_all
from starload.operators.timeline import Timeline, detect_changes
from starload.plans.feeds import customer_records, deduplicate_sales
from starload.sources.inputs import InputReader

AS_OF_KEY = ("customer_id", "sales_timestamp")


def sales_point_in_time_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per sales line, with the customer's as-of status, type and country if `matched`."""
    sales_columns = [
        "order_id",
        "customer_id",
        *SALES_PRODUCT_KEY,
        "sales_timestamp",
        "sales_value",
    ]
    lines = _join_customer_as_of(
        InputReader(spark, data_dir),
        sales_columns,
        ["account_status", "customer_type", "country"],
    )
    return lines.select(
        *sales_columns, "then.*", col("then").isNotNull().alias("matched")
    )


def regional_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales by the customer's country at the time of sale with sales by their current country."""
    inputs = InputReader(spark, data_dir)
    current_customers = max_per_key(
        customer_records(inputs), CUSTOMERS.key, ["dated", "stored", "country"]
    )
    per_customer = (
        _join_customer_as_of(
            inputs, ["customer_id", "sales_timestamp", "sales_value"], ["country"]
        )
        .groupBy("customer_id", col("then.country").alias("then"))
        .agg(count("*").alias("lines"), F.sum("sales_value").alias("value"))
        .join(
            current_customers.select("customer_id", col("country").alias("now")),
            "customer_id",
            "left",
        )
    )
    totals = []
    for view in ("then", "now"):
        in_view = col("view") == view
        totals.append(total(when(in_view, col("lines"))).alias(f"lines_{view}"))
        totals.append(money_total(when(in_view, col("value"))).alias(f"value_{view}"))
    return (
        per_customer.unpivot(["lines", "value"], ["then", "now"], "view", "country")
        .groupBy("country")
        .agg(*totals)
    )


def late_change_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales that were reported with stale customer attributes because of a late-arriving change.

    Returns one row per sales load date (`reported_on`) and later change load date (`corrected_on`). Records that
    change no tracked column do not trigger a restatement.
    """
    inputs = InputReader(spark, data_dir)
    sales, customer_history, timeline = _prepare_as_of_join(inputs)
    # Stored dimension versions have no load date, so they count as known before any sale.
    first_seen = min_per_key(
        customer_history,
        [*AS_OF_KEY, "stored", *CUSTOMER_TRACKED_COLUMNS],
        ["load_date"],
    )
    versions = max_per_key(
        first_seen, AS_OF_KEY, ["stored", *CUSTOMER_TRACKED_COLUMNS, "load_date"]
    )
    changes = detect_changes(versions, timeline, CUSTOMER_TRACKED_COLUMNS).withColumn(
        "change", struct("load_date")
    )
    lines = deduplicate_sales(sales).select(
        *AS_OF_KEY, "load_date", sales_value().alias("value")
    )
    return (
        timeline.as_of(lines, changes, "change")
        .filter("change.load_date > load_date")
        .groupBy(
            col("load_date").alias("reported_on"),
            col("change.load_date").alias("corrected_on"),
        )
        .agg(
            count_distinct("customer_id").alias("customers"),
            count("*").alias("line_count"),
            money_total("value").alias("sales_value"),
        )
    )


def _join_customer_as_of(
    inputs: InputReader, sales_columns: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return `sales_columns` for each sales line, with the customer's as-of `attributes` in the struct `then`."""
    sales, customer_history, timeline = _prepare_as_of_join(inputs)
    versions = max_per_key(
        customer_history, AS_OF_KEY, ["stored", *attributes]
    ).withColumn("then", struct(*attributes))
    return timeline.as_of(
        deduplicate_sales(sales)
        .withColumn("sales_value", sales_value())
        .select(*sales_columns),
        versions,
        "then",
    )


def _prepare_as_of_join(inputs: InputReader) -> tuple[DataFrame, DataFrame, Timeline]:
    """Return the sales, the customer history with a matching timestamp column, and a timeline partitioning both."""
    sales = inputs.feed(SALES)
    customer_history = customer_records(inputs).withColumnRenamed(
        "dated", "sales_timestamp"
    )
    return (
        sales,
        customer_history,
        Timeline.of(
            union_all([sales, customer_history]), CUSTOMERS.key, "sales_timestamp"
        ),
    )
