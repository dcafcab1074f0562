"""Load the SCD Type 2 customer dimension."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starload.model.retail import (
    CUSTOMER_TRACKED_COLUMNS,
    CUSTOMERS,
    DIM_CUSTOMER,
    MART_LAYER,
    SALES,
    YEAR_CLOSE_TIME,
)
from starload.model.schema import Table, bigint, boolean, day, text
from starload.operators.scd2 import ACTIVE_COLUMN, END, START_COLUMN, Scd2
from starload.plans.deliveries import (
    DeliveryCheckpoint,
    read_delivery,
    split_by_delivery,
)
from starload.plans.dimensions.staging import stage_and_publish
from starload.plans.feeds import with_address_columns
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Snapshot, Warehouse

CUSTOMER_HISTORY = Scd2(CUSTOMERS.key, CUSTOMER_TRACKED_COLUMNS)

INFERRED_CUSTOMERS = Table(
    MART_LAYER,
    "dim_customer_inferred",
    (
        text("customer_id", 100),
        day("inferred_on"),
        day("resolved_on"),
        bigint("early_rows"),
        boolean("is_unresolved"),
    ),
)


def customer_scd2_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = YEAR_CLOSE_TIME,
) -> DataFrame:
    """Merge the whole customer feed into the dimension as one batch, inserting late-arriving records into history."""
    inputs = InputReader(spark, data_dir)
    with Warehouse(spark, warehouse_dir).start_from(
        inputs, DIM_CUSTOMER
    ).commit() as commit:
        return stage_and_publish(
            commit,
            DIM_CUSTOMER,
            merged_customers(commit, inputs.feed(CUSTOMERS), load_time),
        )


def customer_scd2_by_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge and publish deliveries sequentially. A rerun resumes from the first new or changed delivery."""
    inputs = InputReader(spark, data_dir)
    checkpoint = DeliveryCheckpoint("dim_customer/deliveries")
    warehouse = Warehouse(spark, warehouse_dir).start_from(inputs, DIM_CUSTOMER)
    with warehouse.commit() as commit:
        deliveries = checkpoint.open_pending(commit, inputs.feed(CUSTOMERS))
        pending_df = inputs.feed(CUSTOMERS).filter(col("load_date").isin(deliveries))
        split_by_delivery(commit, CUSTOMERS.working_copy, pending_df)
    for delivery in deliveries:
        with warehouse.commit() as commit:
            delivery_df = read_delivery(commit, CUSTOMERS.working_copy, delivery)
            stage_and_publish(
                commit, DIM_CUSTOMER, merged_customers(commit, delivery_df, delivery)
            )
            checkpoint.record(commit, delivery)
    return warehouse.read(DIM_CUSTOMER)


def scd2_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: classify each customer as 'untouched', 'new', 'reopened', 'changed', 'backfill' or 'unchanged'. Writes nothing."""
    inputs = InputReader(spark, data_dir)
    return CUSTOMER_HISTORY.change_plan(
        inputs.table(DIM_CUSTOMER), with_address_columns(inputs.feed(CUSTOMERS))
    )


def scd2_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: list the versions the load would retain, expire, reopen or insert, with their validity periods."""
    inputs = InputReader(spark, data_dir)
    merged_df = CUSTOMER_HISTORY.merge(
        inputs.table(DIM_CUSTOMER),
        with_address_columns(inputs.feed(CUSTOMERS)),
        YEAR_CLOSE_TIME,
    )
    return merged_df.select(
        "customer_id", START_COLUMN, END, ACTIVE_COLUMN, "hash_key", "outcome"
    )


def inferred_customer_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an inferred member for each customer whose sales arrived before their first customer record.

    `resolved_on` is the delivery date of that record, and `early_rows` counts the sales rows delivered before it.
    """
    inputs = InputReader(spark, data_dir)
    first_delivery_df = (
        inputs.feed(CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.min("load_date").alias("resolved_on"))
    )
    inferred_df = (
        inputs.feed(SALES)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "load_date")
        .count()
        .join(
            inputs.table(DIM_CUSTOMER).select("customer_id").distinct(),
            "customer_id",
            "left_anti",
        )
        .join(first_delivery_df, "customer_id", "left")
        .filter("resolved_on IS NULL OR load_date < resolved_on")
        .groupBy("customer_id", "resolved_on")
        .agg(
            F.min("load_date").alias("inferred_on"), F.sum("count").alias("early_rows")
        )
        .withColumn("is_unresolved", col("resolved_on").isNull())
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        return commit.replace(INFERRED_CUSTOMERS, inferred_df).drop("is_unresolved")


def merged_customers(
    snapshot: Snapshot, records: DataFrame, load_time: date | datetime
) -> DataFrame:
    """Return the snapshot's customer dimension with `records` merged in as one batch."""
    return CUSTOMER_HISTORY.merge(
        snapshot.read(DIM_CUSTOMER), with_address_columns(records), load_time
    )
