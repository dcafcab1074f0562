"""Constraint violation reports for the feeds and the mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starload.functions.columns import as_text
from starload.model.constraints import FEED_CONSTRAINTS, MART_CONSTRAINTS
from starload.model.retail import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    PRODUCTS,
    SALES,
    SALES_PRODUCT_KEY,
    YEAR_END,
    YEAR_START,
)
from starload.model.schema import Table
from starload.operators.calendar import build_calendar
from starload.operators.checks import (
    count_constraint_violations,
    find_incomplete_rows,
    find_invalid_values,
    find_orphan_keys,
)
from starload.operators.frames import union_all
from starload.plans.dimensions.staging import stage_and_publish
from starload.plans.feeds import union_feed_results
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Warehouse


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values outside their column's allowed set or range, with row counts and first and last load dates."""
    inputs = InputReader(spark, data_dir)
    domains_by_feed = {
        feed: constraints.domains
        for feed, constraints in FEED_CONSTRAINTS.items()
        if constraints.domains
    }
    invalid_values = union_feed_results(
        {
            feed: find_invalid_values(inputs.feed(feed), domains)
            for feed, domains in domains_by_feed.items()
        }
    )
    return invalid_values.groupBy("feed", "column_name", "bad_value").agg(
        count("*").alias("row_count"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    )


def required_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and combination of missing required columns. Only nulls count as missing."""
    inputs = InputReader(spark, data_dir)
    incomplete_rows = union_feed_results(
        {
            feed: find_incomplete_rows(inputs.feed(feed), constraints.required)
            for feed, constraints in FEED_CONSTRAINTS.items()
        }
    )
    return incomplete_rows.groupBy("feed", "missing_columns").agg(
        count("*").alias("row_count")
    )


def mart_constraint_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count key, null and value constraint violations in the three dimensions, and publish those that pass."""
    inputs = InputReader(spark, data_dir)

    def check_table(table: Table) -> DataFrame:
        counts = count_constraint_violations(
            inputs.table(table), MART_CONSTRAINTS[table]
        )
        return counts.select(lit(table.name).alias("table_name"), "*")

    report = materialize(union_all(map(check_table, DIMENSIONS)))
    valid_tables = {row.table_name for row in report.filter("may_publish").collect()}
    with Warehouse(spark, warehouse_dir).commit() as commit:
        for table in DIMENSIONS:
            if table.name in valid_tables:
                stage_and_publish(commit, table, inputs.table(table))
    return report


def sales_foreign_key_check(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Find orphan customer and product keys in sales, and date keys outside `start_date` to `end_date`."""
    inputs = InputReader(spark, data_dir)
    sales = inputs.feed(SALES)
    date_keys = build_calendar(spark, start_date, end_date).select(
        col("date_key").alias("sales_date_key")
    )
    customers = union_all([inputs.table(DIM_CUSTOMER), inputs.feed(CUSTOMERS)])
    products = union_all(
        [inputs.table(DIM_PRODUCT), inputs.feed(PRODUCTS)]
    ).withColumnRenamed("sku", "product_sku")

    def check_foreign_key(
        dimension: str, parent_rows: DataFrame, *key_columns: str
    ) -> DataFrame:
        orphan_keys = find_orphan_keys(
            sales,
            parent_rows,
            key_columns,
            row_count=count("*"),
            first_load_date=F.min("load_date"),
        )
        aliased_keys = (
            as_text(column).alias(name)
            for column, name in zip(key_columns, ("missing_key", "missing_sku"))
        )
        return orphan_keys.select(
            lit(dimension).alias("dimension"),
            *aliased_keys,
            "row_count",
            "first_load_date",
        )

    return union_all(
        [
            check_foreign_key("product", products, *SALES_PRODUCT_KEY),
            check_foreign_key("customer", customers, "customer_id"),
            check_foreign_key("date", date_keys, "sales_date_key"),
        ]
    )
