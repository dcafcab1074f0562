"""Quarantine tables holding one example of each failing record. Merges are insert-only and never update stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from starload.functions.columns import any_null, none_null
from starload.model.retail import (
    CUSTOMER_QUARANTINE,
    CUSTOMERS,
    PRODUCTS,
    QUARANTINE_TABLES,
    SALES,
)
from starload.model.schema import Feed
from starload.operators.dedup import find_rows_to_insert, min_per_key
from starload.operators.rules import Rule, violates_any, violated_rule_ids, failing_rows
from starload.operators.skew import salted_join
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Warehouse


def customer_quarantine_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the earliest failing record of each customer who is not already quarantined."""
    return _populate_quarantine(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), CUSTOMERS
    )


def product_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the earliest delivered failing record for each product and SKU."""
    return _populate_quarantine(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), PRODUCTS
    ).drop("is_new")


def sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each distinct failing sales line with the list of rules it violates."""
    return _populate_quarantine(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), SALES
    ).drop("is_new")


def quarantine_release(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Revalidate quarantined customers against their newer records, and release those whose latest records pass.

    The verdict is 'no_news' if there is no newer record, 'still_failing' if any record with the latest timestamp
    fails, and 'released' otherwise.
    """
    inputs = InputReader(spark, data_dir)
    customers = inputs.feed(CUSTOMERS)
    rules = inputs.rules().checked(CUSTOMERS, customers)
    with init_quarantine(
        inputs, Warehouse(spark, warehouse_dir), CUSTOMERS
    ).commit() as commit:
        revalidated = materialize(
            _with_revalidation_counts(
                commit.read(CUSTOMER_QUARANTINE), customers, rules
            )
        )
        commit.replace(CUSTOMER_QUARANTINE, revalidated.filter("verdict != 'released'"))
    return revalidated.select(
        "customer_id", "verdict", "latest_time", "newer_rows", "failing_rows"
    )


def quarantine_failures(
    commit: Commit, feed: Feed, invalid_rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Pass rows that violate `rules` to `add_to_quarantine`, populating `broken_rules` if the table has that column."""
    if "broken_rules" in QUARANTINE_TABLES[feed].columns:
        invalid_rows = min_per_key(
            invalid_rows,
            feed.columns,
            ["load_date"],
            broken_rules=violated_rule_ids(rules),
        )
    return add_to_quarantine(commit, feed, invalid_rows, record_identity(feed))


def add_to_quarantine(
    commit: Commit, feed: Feed, rows: DataFrame, merge_key: Column
) -> DataFrame:
    """Insert the earliest row for each `merge_key` that is not already in the feed's quarantine table.

    Returns the full quarantine table as written, with `is_new` true for the rows inserted by this call.
    """
    table = QUARANTINE_TABLES[feed]
    existing_rows = commit.read(table)
    order_by = [
        name
        for name in ("load_date", "created_time", *table.columns)
        if name in table.columns
    ]
    inserted_rows = commit.append(
        table, find_rows_to_insert(rows, existing_rows, merge_key, order_by)
    )
    return existing_rows.withColumn("is_new", lit(False)).union(
        inserted_rows.withColumn("is_new", lit(True))
    )


def record_identity(feed: Feed) -> Column:
    """Return the business key, falling back to all feed columns if the feed has no key or any key column is null."""
    content = struct(*feed.columns)
    return (
        struct(*feed.key, when(any_null(feed.key), content).alias("content"))
        if feed.key
        else content
    )


def init_quarantine(inputs: InputReader, warehouse: Warehouse, feed: Feed) -> Warehouse:
    """Seed a new customer quarantine table from the input table. Other quarantine tables start empty."""
    if feed == CUSTOMERS and not warehouse.locations(CUSTOMER_QUARANTINE):
        with warehouse.commit() as commit:
            commit.replace(CUSTOMER_QUARANTINE, inputs.table(CUSTOMER_QUARANTINE))
    return warehouse


def _populate_quarantine(
    inputs: InputReader, warehouse: Warehouse, feed: Feed
) -> DataFrame:
    rows = inputs.feed(feed)
    rules = inputs.rules().checked(feed, rows)
    with init_quarantine(inputs, warehouse, feed).commit() as commit:
        return quarantine_failures(commit, feed, failing_rows(rows, rules), rules)


def _with_revalidation_counts(
    quarantine: DataFrame, customers: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    flagged_rows = customers.filter(none_null(["customer_id", "created_time"])).select(
        "customer_id",
        col("created_time").alias("sent_at"),
        violates_any(rules).alias("fails"),
    )
    update_stats = (
        salted_join(
            flagged_rows,
            quarantine.select("customer_id", "created_time"),
            CUSTOMERS.key,
            "inner",
        )
        .filter("created_time IS NULL OR sent_at > created_time")
        .groupBy("customer_id")
        .agg(
            F.max("sent_at").alias("latest_time"),
            F.max(when(col("fails"), col("sent_at"))).alias("latest_failure"),
            count("*").alias("newer_rows"),
            count_if("fails").alias("failing_rows"),
        )
    )
    verdict = (
        when(col("latest_time").isNull(), "no_news")
        .when(col("latest_failure") == col("latest_time"), "still_failing")
        .otherwise("released")
    )
    revalidated = quarantine.join(update_stats, "customer_id", "left").withColumn(
        "verdict", verdict
    )
    return revalidated.fillna(0, ["newer_rows", "failing_rows"])
