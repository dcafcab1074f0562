"""Reports that compare sales with list price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    struct,
    timestamp_add,
    when,
)

from starload.functions.columns import none_null
from starload.functions.measures import TOTAL_AMOUNT_TYPE, money_total, sales_value
from starload.model.retail import DIM_PRODUCT, PRODUCTS, SALES, SALES_PRODUCT_KEY
from starload.operators.frames import union_all
from starload.operators.skew import compute_task_count
from starload.operators.timeline import Timeline, detect_changes, total_before
from starload.plans.feeds import price_points, deduplicate_sales
from starload.sources.inputs import InputReader

# Aligns product revision columns with the sales schema so both can share a timeline.
REVISION_TO_SALES_COLUMNS = {"sku": "product_sku", "created_time": "sales_timestamp"}


def sales_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's lines sold at, below and above the effective list price, and sum the net discount."""
    inputs = InputReader(spark, data_dir)
    sales = inputs.feed(SALES).filter(none_null(SALES_PRODUCT_KEY))
    lines = deduplicate_sales(sales).select(
        *SALES_PRODUCT_KEY, "sales_timestamp", "unit_price", "quantity"
    )
    priced_lines = with_list_price(
        inputs, lines, price_timeline(inputs, sales), compute_task_count(sales)
    )
    discount = col("list_price") - col("unit_price")
    return priced_lines.groupBy(*SALES_PRODUCT_KEY).agg(
        count_if(discount.isNull()).alias("unpriced_lines"),
        count_if(discount == 0).alias("at_list"),
        count_if(discount > 0).alias("below_list"),
        count_if(discount < 0).alias("above_list"),
        money_total(col("quantity") * discount).alias("discount_value"),
    )


def price_change_effect(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return each product's units and sales value in the `days` before and after every list price change.

    A range join would cost O(changes * sales) per product, which is expensive for best sellers. Instead, look up the
    running sales totals at the three window boundaries and take their differences.
    """
    inputs = InputReader(spark, data_dir)
    revisions = inputs.feed(PRODUCTS)
    sales = inputs.feed(SALES).filter(
        none_null([*SALES_PRODUCT_KEY, "sales_timestamp"])
    )

    price_changes = detect_changes(
        price_points(revisions),
        Timeline.of(revisions, PRODUCTS.key, "created_time"),
        ["price"],
    )
    change = struct(
        col("created_time").alias("changed_at"),
        col("before.price").alias("old_price"),
        col("price").alias("new_price"),
    )
    window_boundaries = (
        price_changes.filter(col("before").isNotNull())
        .select(
            *PRODUCTS.key,
            change.alias("change"),
            explode(lit([-days, 0, days])).alias("offset"),
        )
        .withColumns(
            {
                "created_time": timestamp_add("DAY", "offset", "change.changed_at"),
                "is_sale": lit(False),
            }
        )
        .withColumnsRenamed(REVISION_TO_SALES_COLUMNS)
    )
    sales_totals = (
        deduplicate_sales(sales)
        .groupBy(*SALES_PRODUCT_KEY, "sales_timestamp")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(sales_value()).alias("value"),
            lit(True).alias("is_sale"),
        )
    )
    running_totals = _build_timeline(sales, revisions).annotate(
        union_all([sales_totals, window_boundaries]),
        then_by=["is_sale", "offset"],
        units_so_far=total_before(col("units")),
        value_so_far=total_before(col("value")),
    )

    def sum_between(start: int, end: int, cumulative_column: str) -> Column:
        return F.sum(
            when(col("offset") == end, col(cumulative_column)).when(
                col("offset") == start, -col(cumulative_column)
            )
        )

    metrics = {
        "units_before": sum_between(-days, 0, "units_so_far"),
        "units_after": sum_between(0, days, "units_so_far"),
        "value_before": sum_between(-days, 0, "value_so_far").cast(TOTAL_AMOUNT_TYPE),
        "value_after": sum_between(0, days, "value_so_far").cast(TOTAL_AMOUNT_TYPE),
    }
    return (
        running_totals.filter("NOT is_sale")
        .groupBy(*SALES_PRODUCT_KEY, "change")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("product_id", col("product_sku").alias("sku"), "change.*", *metrics)
    )


def with_list_price(
    inputs: InputReader,
    lines: DataFrame,
    timeline: Timeline,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the `list_price` effective at the time of sale (null if none) and `timeline`'s partitioning columns."""
    prices = price_points(_read_product_revisions(inputs)).withColumnsRenamed(
        {**REVISION_TO_SALES_COLUMNS, "price": "list_price"}
    )
    return timeline.placed_as_of(lines, prices, "list_price", num_partitions)


def price_timeline(inputs: InputReader, sales: DataFrame) -> Timeline:
    """Build the timeline that partitions the as-of join between `sales` and list prices."""
    return _build_timeline(sales, _read_product_revisions(inputs))


def _read_product_revisions(inputs: InputReader) -> DataFrame:
    return union_all([inputs.table(DIM_PRODUCT), inputs.feed(PRODUCTS)])


def _build_timeline(sales: DataFrame, revisions: DataFrame) -> Timeline:
    return Timeline.of(
        union_all([sales, revisions.withColumnsRenamed(REVISION_TO_SALES_COLUMNS)]),
        SALES_PRODUCT_KEY,
        "sales_timestamp",
    )
