"""Deduplicate feeds and count duplicates. Comparisons are null-safe, and strings and timestamps must match exactly."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    posexplode,
    sort_array,
)

from starload.functions.measures import total
from starload.model.retail import CUSTOMERS, FEEDS, PRODUCTS, SALES
from starload.model.schema import Feed
from starload.operators.dedup import Partitioner, drop_duplicates
from starload.plans.feeds import union_feed_results
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Commit, Warehouse

log = logging.getLogger(__name__)


def dedup_customer_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate customer records across deliveries, keeping the earliest load date."""
    return _dedup(spark, data_dir, warehouse_dir, CUSTOMERS, CUSTOMERS.columns).drop(
        "copies"
    )


def dedup_sales_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate sales lines within each delivery, with the occurrence count in `copies`."""
    return _dedup(spark, data_dir, warehouse_dir, SALES, SALES.delivered.columns)


def dedup_product_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    compared: Sequence[str] = (*PRODUCTS.key, "created_time"),
) -> DataFrame:
    """Deduplicate products on the `compared` columns, keeping one whole row and the occurrence count in `copies`."""
    return _dedup(spark, data_dir, warehouse_dir, PRODUCTS, compared)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct rows and distinct rows seen in an earlier delivery, per feed and delivery."""
    inputs = InputReader(spark, data_dir)
    return union_feed_results(
        {feed: _count_duplicates(inputs.feed(feed), feed) for feed in FEEDS}
    )


def remove_duplicates(
    commit: Commit,
    feed: Feed,
    rows: DataFrame,
    compared: Sequence[str] | None = None,
    sort_by: str | None = None,
    layout: Partitioner | None = None,
) -> DataFrame:
    """Overwrite the feed's working copy with `rows` deduplicated on `compared` (default: all feed columns).

    The number of rows removed is logged and stored in the warehouse under the progress key `duplicates_removed/<feed>`.
    """
    deduplicated = drop_duplicates(
        rows.select(*feed.delivered.columns), compared or feed.columns, layout
    )
    written_rows = commit.replace(
        feed.working_copy,
        deduplicated.sortWithinPartitions(sort_by) if sort_by else deduplicated,
    )
    removed_count = written_rows.agg(total(col("copies") - 1)).first()[0]
    commit.record_progress(f"duplicates_removed/{feed.name}", removed_count)
    log.info("removed %d repeated rows from %s", removed_count, feed.name)
    return written_rows


def _dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    compared: Sequence[str],
) -> DataFrame:
    with Warehouse(spark, warehouse_dir).commit() as commit:
        return remove_duplicates(
            commit, feed, InputReader(spark, data_dir).feed(feed), compared
        )


def _count_duplicates(rows: DataFrame, feed: Feed) -> DataFrame:
    # The collected set is bounded at one date per delivery, regardless of the number of duplicates.
    deliveries_by_record = rows.groupBy(*feed.columns).agg(
        sort_array(collect_set("load_date")).alias("deliveries")
    )
    distinct_counts = (
        deliveries_by_record.select(
            posexplode("deliveries").alias("earlier", "load_date")
        )
        .groupBy("load_date")
        .agg(
            count("*").alias("rows_kept"),
            count_if(col("earlier") > 0).alias("rows_seen_before"),
        )
    )
    input_counts = rows.groupBy("load_date").agg(count("*").alias("rows_in"))
    removed_count = (col("rows_in") - col("rows_kept")).alias("rows_removed")
    counts = input_counts.join(distinct_counts, "load_date")
    return counts.select(
        "load_date", "rows_in", "rows_kept", removed_count, "rows_seen_before"
    )
