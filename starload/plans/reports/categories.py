"""Sales by product category. Sales are pre-aggregated per product before the category join to avoid skew."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    trunc,
)

from starload.functions.columns import none_null
from starload.functions.dates import date_key, parse_date_key, truncate_to_day
from starload.functions.measures import (
    TOTAL_AMOUNT_TYPE,
    line_measures,
    margin,
    money_total,
    sales_value,
    total,
)
from starload.model.retail import SALES, SALES_PRODUCT_KEY, YEAR_END, YEAR_START
from starload.operators.frames import create_literal_df, union_all
from starload.plans.current import get_product_categories
from starload.plans.feeds import deduplicate_sales
from starload.sources.inputs import InputReader


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, cost and margin to three levels: 'month' (per category and month), 'category' and 'total'."""
    inputs = InputReader(spark, data_dir)
    measures = line_measures()
    per_product = (
        deduplicate_sales(inputs.feed(SALES))
        .groupBy(
            *SALES_PRODUCT_KEY,
            trunc(truncate_to_day("sales_timestamp"), "month").alias("month"),
        )
        .agg(
            count("*").alias("line_count"),
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
        )
        .join(get_product_categories(inputs), list(SALES_PRODUCT_KEY), "left")
    )
    levels = per_product.selectExpr(
        "stack(3, 'month', category, month, 'category', category, NULL, 'total', NULL, NULL)"
        " AS (level, category, month)",
        "line_count",
        *measures,
    )
    # Spark's rollup omits the grand total on empty input, so build the levels explicitly and add a placeholder total.
    return (
        union_all([levels, create_literal_df(spark, [("total",)], "level string")])
        .groupBy("level", "category", "month")
        .agg(
            total("line_count").alias("line_count"),
            *(money_total(name).alias(name) for name in measures),
        )
    )


def daily_sales_to_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Return sales per category for every day in the inclusive range, with week/month/quarter/year-to-date totals."""
    inputs = InputReader(spark, data_dir)
    sales_in_range = inputs.feed(SALES).filter(
        col("sales_date_key").between(
            date_key(lit(start_date)), date_key(lit(end_date))
        )
    )
    daily_sales = (
        deduplicate_sales(sales_in_range)
        .groupBy(*SALES_PRODUCT_KEY, "sales_date_key")
        .agg(count("*").alias("lines"), F.sum(sales_value()).alias("value"))
        .join(get_product_categories(inputs), list(SALES_PRODUCT_KEY), "left")
        .groupBy("category", parse_date_key("sales_date_key").alias("day"))
        .agg(
            struct(F.sum("lines").alias("lines"), F.sum("value").alias("value")).alias(
                "sold"
            )
        )
        .filter(col("day").isNotNull())
    )
    # The collected map is bounded: each category now has at most one entry per calendar day.
    gap_filled = (
        daily_sales.groupBy("category")
        .agg(map_from_entries(collect_list(struct("day", "sold"))).alias("by_day"))
        .withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
        .select("category", "day", expr("by_day[day]").alias("sold"))
        .withColumn(
            "sales_value", coalesce("sold.value", lit(0)).cast(TOTAL_AMOUNT_TYPE)
        )
    )
    running_totals = (
        F.sum("sales_value")
        .over(Window.partitionBy("category", trunc("day", period)).orderBy("day"))
        .alias(f"{period}_to_date")
        for period in ("week", "month", "quarter", "year")
    )
    line_count = coalesce("sold.lines", lit(0)).alias("line_count")
    return gap_filled.select(
        "category",
        date_key(col("day")).alias("date_key"),
        line_count,
        "sales_value",
        *running_totals,
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` SKUs by margin per category and quarter, breaking ties by ascending product id and SKU."""
    inputs = InputReader(spark, data_dir)
    per_product = (
        deduplicate_sales(
            inputs.feed(SALES).filter(
                none_null([*SALES_PRODUCT_KEY, "sales_timestamp"])
            )
        )
        .groupBy(
            *SALES_PRODUCT_KEY,
            trunc(truncate_to_day("sales_timestamp"), "quarter").alias("quarter_start"),
        )
        .agg(money_total(margin()).alias("margin"), total("quantity").alias("units"))
        .join(get_product_categories(inputs), list(SALES_PRODUCT_KEY), "left")
    )
    margin_window = Window.partitionBy("quarter_start", "category").orderBy(
        desc("margin"), *SALES_PRODUCT_KEY
    )
    rank = row_number().over(margin_window).alias("margin_rank")
    # Spark also applies the rank filter before the shuffle, so each task shuffles at most `top_n` rows per group.
    ranked = per_product.select(
        "quarter_start", "category", rank, *SALES_PRODUCT_KEY, "margin", "units"
    )
    return ranked.filter(col("margin_rank") <= top_n)
