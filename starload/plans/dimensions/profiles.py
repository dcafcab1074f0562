"""Load the SCD Type 1 customer profile dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starload.model.retail import CUSTOMERS, DIM_PROFILE, PROFILE_ATTRIBUTES
from starload.operators.dedup import max_per_key
from starload.operators.frames import union_all
from starload.operators.scd1 import scd1_merge
from starload.operators.skew import salted_join
from starload.plans.dimensions.staging import stage_and_publish
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Snapshot, Warehouse


def customer_profile_scd1_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert customer profiles. Stored profiles have no timestamp, so the latest delivery takes precedence."""
    inputs = InputReader(spark, data_dir)
    with Warehouse(spark, warehouse_dir).start_from(
        inputs, DIM_PROFILE
    ).commit() as commit:
        return stage_and_publish(
            commit, DIM_PROFILE, merge_profiles(commit, inputs.feed(CUSTOMERS))
        )


def profile_snapshot_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a profile snapshot that replaces each incoming customer's rows with their latest record, and return the diff.

    Both snapshots are read back, and the diff lists each distinct row whose count changed. The old snapshot is
    retained for `Warehouse.roll_back`.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.locations(DIM_PROFILE):
        with warehouse.commit() as commit:
            stage_and_publish(commit, DIM_PROFILE, inputs.table(DIM_PROFILE))
    old_version = warehouse.version

    incoming_df = inputs.feed(CUSTOMERS).filter(col("customer_id").isNotNull())
    latest_df = max_per_key(
        incoming_df, CUSTOMERS.key, ["created_time", *PROFILE_ATTRIBUTES]
    )
    with warehouse.commit() as commit:
        unmatched_df = salted_join(
            commit.read(DIM_PROFILE),
            latest_df.select("customer_id"),
            CUSTOMERS.key,
            "left_anti",
        )
        stage_and_publish(commit, DIM_PROFILE, union_all([unmatched_df, latest_df]))

    before_df = warehouse.as_of(old_version).read(DIM_PROFILE).withColumn("old", lit(1))
    after_df = warehouse.read(DIM_PROFILE).withColumn("new", lit(1))
    return (
        union_all([before_df, after_df])
        .groupBy(*DIM_PROFILE.columns)
        .agg(count("old").alias("rows_before"), count("new").alias("rows_after"))
        .filter("rows_before != rows_after")
    )


def merge_profiles(snapshot: Snapshot, incoming_df: DataFrame) -> DataFrame:
    """Merge any number of deliveries into the snapshot's profiles in one batch, as if applied sequentially."""
    return scd1_merge(
        snapshot.read(DIM_PROFILE),
        incoming_df,
        CUSTOMERS.key,
        recency=["load_date", "created_time"],
    )
