"""Surrogate keys for customer versions, so reports can join sales to customers on one key instead of a time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from starload.functions.columns import none_null
from starload.model.retail import (
    CUSTOMERS,
    DIM_CUSTOMER,
    MART_LAYER,
    SALES,
    YEAR_CLOSE_TIME,
)
from starload.model.schema import Table, bigint
from starload.operators.frames import union_all
from starload.operators.numbering import assign_row_numbers
from starload.operators.scd2 import START_COLUMN
from starload.operators.timeline import Timeline
from starload.plans.dimensions.customers import merged_customers
from starload.plans.dimensions.staging import stage_and_publish
from starload.plans.feeds import deduplicate_sales
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Warehouse

VERSION_KEY = ["customer_id", START_COLUMN]
CUSTOMER_KEYS = Table(
    MART_LAYER,
    "dim_customer_keys",
    (bigint("customer_key"), *DIM_CUSTOMER.pick(*VERSION_KEY)),
)

# Sentinel keys for sales with a null customer_id, and for sales whose customer had no version at the time of sale.
ANONYMOUS_CUSTOMER_KEY = -1
UNKNOWN_CUSTOMER_KEY = -2


def sales_customer_key_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the customer dimension and its surrogate keys, then look up each sale line's key as of the time of sale.

    A version's key never changes, even when a late-arriving record is inserted before it.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir).start_from(inputs, DIM_CUSTOMER)
    with warehouse.commit() as commit:
        merged_df = merged_customers(commit, inputs.feed(CUSTOMERS), YEAR_CLOSE_TIME)
        _assign_surrogate_keys(
            commit, stage_and_publish(commit, DIM_CUSTOMER, merged_df)
        )

    sales = inputs.feed(SALES)
    versions = warehouse.read(CUSTOMER_KEYS).select(
        "customer_id",
        col(START_COLUMN).alias("sales_timestamp"),
        struct("customer_key", START_COLUMN).alias("version"),
    )
    timeline = Timeline.of(
        union_all([sales, versions]), CUSTOMERS.key, "sales_timestamp"
    )
    fallback_key = when(col("customer_id").isNull(), ANONYMOUS_CUSTOMER_KEY).otherwise(
        UNKNOWN_CUSTOMER_KEY
    )
    return timeline.as_of(deduplicate_sales(sales), versions, "version").select(
        *SALES.columns,
        col("version")[START_COLUMN].alias("version_start"),
        coalesce("version.customer_key", fallback_key).alias("customer_key"),
    )


def _assign_surrogate_keys(commit: Commit, dimension_df: DataFrame) -> None:
    existing_keys = commit.read(CUSTOMER_KEYS)
    versions = (
        dimension_df.select(*VERSION_KEY).filter(none_null(VERSION_KEY)).distinct()
    )
    new_versions = materialize(versions.join(existing_keys, VERSION_KEY, "left_anti"))
    max_key = existing_keys.agg(F.max("customer_key")).first()[0] or 0
    commit.append(
        CUSTOMER_KEYS, assign_row_numbers(new_versions, "customer_key", after=max_key)
    )
