"""Join the sales and customer streams, buffering sales for late-arriving customers with no timeout.

Without a watermark, Spark's built-in stream-stream join would never evict state. Instead, unmatched sales are appended
to a log and count as pending until their customer arrives. Compaction removes released sales from the log.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starload.model.retail import CUSTOMERS, DIM_CUSTOMER, LIVE_LAYER, SALES
from starload.model.schema import Table
from starload.operators.frames import cached, union_all
from starload.operators.skew import lookup_join, salted_join
from starload.plans.parallel import run_concurrently
from starload.plans.upserts import (
    append_partitions,
    key_bucket,
    collect_partition_values,
)
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Snapshot, Warehouse
from starload.streaming.flow import MicroBatchPipeline

KNOWN_CUSTOMERS = Table(
    LIVE_LAYER, "known_customers", CUSTOMERS.delivered.pick("customer_id")
)
RELEASED_SALES = Table(LIVE_LAYER, "sales_released", SALES.delivered.fields)
PENDING_SALES_LOG = Table(LIVE_LAYER, "sales_held_log", SALES.delivered.fields)
ANONYMOUS_SALES = Table(LIVE_LAYER, "sales_anonymous", SALES.delivered.fields)


def stream_sales_awaiting_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run both streams and return daily counts of released, pending and anonymous sales rows."""
    reader = InputReader(spark, data_dir)
    streams = (reader.stream(SALES), reader.stream(CUSTOMERS))
    warehouse = build_pending_sales_pipeline(
        Warehouse(spark, warehouse_dir), *streams, reader.table(DIM_CUSTOMER)
    ).drain()
    sales_by_status = {
        "released_rows": warehouse.read(RELEASED_SALES),
        "held_rows": held_sales(warehouse),
        "anonymous_rows": warehouse.read(ANONYMOUS_SALES),
    }
    flagged_df = union_all(
        sales_df.withColumn(status, lit(1))
        for status, sales_df in sales_by_status.items()
    )
    return flagged_df.groupBy("sales_date_key").agg(
        *(count(status).alias(status) for status in sales_by_status)
    )


def build_pending_sales_pipeline(
    warehouse: Warehouse,
    sales: DataFrame,
    customers: DataFrame,
    initial_customers: DataFrame,
) -> MicroBatchPipeline:
    """Build a pipeline that releases each sale in the first batch by which both it and its customer have arrived."""
    if not warehouse.has(KNOWN_CUSTOMERS):
        with warehouse.commit() as commit:
            append_partitions(
                commit,
                KNOWN_CUSTOMERS,
                key_bucket(commit, CUSTOMERS.key),
                _distinct_customer_ids(initial_customers),
            )
    events_df = union_all(
        [
            sales.withColumn("is_sale", lit(True)),
            customers.select("customer_id", lit(False).alias("is_sale")),
        ]
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        with cached(batch):
            _release_matched_sales(commit, batch)

    return MicroBatchPipeline("waiting_sales", warehouse, events_df, process_batch)


def held_sales(snapshot: Snapshot) -> DataFrame:
    """Return the pending sales whose customer has not arrived yet."""
    return _get_unmatched_sales(snapshot, snapshot.read(PENDING_SALES_LOG))


def _release_matched_sales(commit: Commit, batch: DataFrame) -> None:
    """Record new customers, release matched sales and route the rest to the pending or anonymous table.

    Stored rows are only scanned for the batch's customers. The lookup does not rewrite them, and does not shuffle
    them when the batch is small.
    """
    bucket = key_bucket(commit, CUSTOMERS.key)
    batch_customers_df = materialize(_distinct_customer_ids(batch))
    stored_df = commit.read(
        KNOWN_CUSTOMERS, partitions=collect_partition_values(batch_customers_df, bucket)
    )
    existing_customers_df = materialize(
        lookup_join(stored_df, batch_customers_df, CUSTOMERS.key, "left_semi")
    )
    new_customers_df = _distinct_customer_ids(batch.filter("NOT is_sale")).join(
        existing_customers_df, "customer_id", "left_anti"
    )
    new_customers_df = append_partitions(
        commit, KNOWN_CUSTOMERS, bucket, new_customers_df
    )

    released_df = lookup_join(
        commit.read(PENDING_SALES_LOG), new_customers_df, CUSTOMERS.key, "left_semi"
    )
    known_customers_df = existing_customers_df.union(new_customers_df).withColumn(
        "is_known", lit(True)
    )
    with cached(
        salted_join(
            batch.filter("is_sale AND customer_id IS NOT NULL"),
            known_customers_df,
            CUSTOMERS.key,
        )
    ) as joined_df:
        run_concurrently(
            commit.spark,
            lambda: commit.append(
                RELEASED_SALES, union_all([released_df, joined_df.filter("is_known")])
            ),
            lambda: commit.append(
                PENDING_SALES_LOG, joined_df.filter("is_known IS NULL")
            ),
            lambda: commit.append(
                ANONYMOUS_SALES, batch.filter("is_sale AND customer_id IS NULL")
            ),
        )
    commit.compact(PENDING_SALES_LOG, partial(_get_unmatched_sales, commit))


def _get_unmatched_sales(snapshot: Snapshot, sales: DataFrame) -> DataFrame:
    return salted_join(
        sales, snapshot.read(KNOWN_CUSTOMERS), CUSTOMERS.key, "left_anti"
    )


def _distinct_customer_ids(df: DataFrame) -> DataFrame:
    return df.select("customer_id").dropna().distinct()
