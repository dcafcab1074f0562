"""Query, validate and repair customer history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
)

from starload.functions.address import ADDRESS_FIELD_POSITIONS
from starload.functions.columns import as_text, none_null
from starload.functions.dates import truncate_to_day
from starload.functions.hashing import change_hash
from starload.model.retail import (
    CUSTOMER_TRACKED_COLUMNS,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PROFILE,
    MART_LAYER,
    PROFILE_ATTRIBUTES,
    YEAR_END,
    YEAR_START,
)
from starload.model.schema import Table
from starload.operators.dedup import max_per_key
from starload.operators.scd2 import START_COLUMN
from starload.operators.timeline import Timeline, detect_changes
from starload.plans.dimensions.customers import CUSTOMER_HISTORY
from starload.plans.dimensions.staging import stage_and_publish
from starload.plans.feeds import customer_records, with_address_columns
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse

REJECTED_VERSIONS = Table(MART_LAYER, "dim_customer_rejects", DIM_CUSTOMER.fields)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with an active version, joined to their profile. Both sides are deduplicated."""
    inputs = InputReader(spark, data_dir)
    profiles_df = max_per_key(
        inputs.table(DIM_PROFILE).drop("account_status"),
        CUSTOMERS.key,
        PROFILE_ATTRIBUTES[1:],
    )
    current_df = CUSTOMER_HISTORY.current(inputs.table(DIM_CUSTOMER))
    return current_df.select(
        "customer_id", *CUSTOMER_TRACKED_COLUMNS, START_COLUMN, "active_rows"
    ).join(profiles_df, "customer_id", "left")


def customer_change_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record's parsed address fields and the change hash it would have in the dimension."""
    records_df = with_address_columns(InputReader(spark, data_dir).feed(CUSTOMERS))
    hash_col = change_hash("customer_id", *CUSTOMER_TRACKED_COLUMNS).alias(
        "change_hash"
    )
    return records_df.select(
        "customer_id", "created_time", "load_date", *ADDRESS_FIELD_POSITIONS, hash_col
    )


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with one row per change to a tracked field, with the old and new values as strings."""
    version_key = ["customer_id", "created_time"]
    records_df = with_address_columns(
        InputReader(spark, data_dir).feed(CUSTOMERS)
    ).filter(none_null(version_key))
    timeline = Timeline.of(records_df, CUSTOMERS.key, "created_time")
    changes_df = detect_changes(
        max_per_key(records_df, version_key, CUSTOMER_TRACKED_COLUMNS),
        timeline,
        CUSTOMER_TRACKED_COLUMNS,
    )
    field_diffs = (
        struct(
            lit(name).alias("field_name"),
            as_text(col("before")[name]).alias("old_value"),
            as_text(name).alias("new_value"),
        )
        for name in CUSTOMER_TRACKED_COLUMNS
    )
    return (
        changes_df.filter(col("before").isNotNull())
        .select(
            "customer_id",
            col("created_time").alias("changed_at"),
            inline(array(*field_diffs)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def customer_month_end_counts(
    spark: SparkSession, data_dir: str, first: date = YEAR_START, last: date = YEAR_END
) -> DataFrame:
    """Count customers by type and status as of each month end from `first` to `last`."""
    state_cols = ("customer_type", "account_status")
    first_month = lit(first.replace(day=1))
    last_month = lit(last.replace(day=1))
    records_df = customer_records(InputReader(spark, data_dir)).withColumn(
        "month", greatest(trunc(truncate_to_day("dated"), "month"), first_month)
    )
    # Deduplicate to one row per customer and month, which bounds the window size however many records a customer has.
    month_end_df = max_per_key(
        records_df.filter(col("month") <= last_month),
        ["customer_id", "month"],
        ["dated", "stored", *state_cols],
    )
    next_change = lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    periods_df = month_end_df.withColumn(
        "through", coalesce(add_months(next_change, -1), last_month)
    )
    month_offset = explode(
        sequence(lit(0), months_between("through", "month").cast("int"))
    )
    return (
        periods_df.groupBy("month", "through", *state_cols)
        .count()
        .withColumn("months_on", month_offset)
        .groupBy(
            last_day(add_months("month", "months_on")).alias("month_end"), *state_cols
        )
        .agg(F.sum("count").alias("customers"))
    )


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored history has overlaps, gaps, incorrect flags, or zero or multiple active versions."""
    return CUSTOMER_HISTORY.damage(InputReader(spark, data_dir).table(DIM_CUSTOMER))


def scd2_history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove conflicting and redundant versions, recompute end dates and active flags, and publish the dimension.

    Rows with a null customer ID or start date cannot be assigned to a history and go to `dim_customer_rejects`.
    """
    with Warehouse(spark, warehouse_dir).start_from(
        InputReader(spark, data_dir), DIM_CUSTOMER
    ).commit() as commit:
        existing_df = commit.read(DIM_CUSTOMER)
        is_valid = none_null(["customer_id", START_COLUMN])
        commit.append(REJECTED_VERSIONS, existing_df.filter(~is_valid))
        repaired_df = stage_and_publish(
            commit,
            DIM_CUSTOMER,
            CUSTOMER_HISTORY.versions(existing_df.filter(is_valid)),
        )
    return repaired_df.drop("created_time", "update_time", "hash_key")
