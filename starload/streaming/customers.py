"""Streaming jobs for customer records: audits, SCD Type 2 history, profile upserts and email conflict alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from starload.functions.columns import none_null
from starload.model.retail import (
    AUDIT_LOG,
    CUSTOMER_TRACKED_COLUMNS,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PROFILE,
    LIVE_LAYER,
    PROFILE_ATTRIBUTES,
)
from starload.model.schema import Table, bigint, text, timestamp
from starload.operators.dedup import max_per_key, min_per_key
from starload.operators.frames import conform_to_schema
from starload.operators.rules import RuleCatalog, violates_any
from starload.operators.scd2 import ACTIVE_COLUMN, END, START_COLUMN
from starload.plans.dimensions.customers import CUSTOMER_HISTORY
from starload.plans.feeds import with_address_columns
from starload.plans.parallel import run_concurrently
from starload.plans.quality.audit_log import build_log_entries
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Commit, Warehouse
from starload.streaming.flow import MicroBatchPipeline
from starload.streaming.keyed import MergeOnReadTable, KeyedView

LIVE_LOG = Table(
    LIVE_LAYER, "audit_logs", (*AUDIT_LOG.fields, timestamp("created_time"))
)
CLEAN_RECORDS = Table(LIVE_LAYER, "customer_clean", CUSTOMERS.delivered.fields)
FAILED_RECORDS = Table(LIVE_LAYER, "customer_failed", CUSTOMERS.delivered.fields)

CUSTOMER_RECORDS = Table(
    LIVE_LAYER,
    "customer_records",
    DIM_CUSTOMER.pick("customer_id", *CUSTOMER_TRACKED_COLUMNS, START_COLUMN),
)
LIVE_CUSTOMERS = MergeOnReadTable(
    Table(
        LIVE_LAYER,
        "dim_customer",
        (*CUSTOMER_RECORDS.fields, *DIM_CUSTOMER.pick(END, ACTIVE_COLUMN)),
    ),
    CUSTOMERS.key,
)

LIVE_PROFILES = MergeOnReadTable(
    Table(
        LIVE_LAYER, "dim_customer_profile", (*DIM_PROFILE.fields, timestamp("as_of"))
    ),
    CUSTOMERS.key,
    precedence=("as_of", *PROFILE_ATTRIBUTES),
)

EMAIL_HOLDERS = Table(
    LIVE_LAYER,
    "email_holders",
    CUSTOMERS.delivered.pick("email", "customer_id", "created_time"),
)
EMAIL_CONFLICT_ALERTS = MergeOnReadTable(
    Table(
        LIVE_LAYER,
        "email_alerts",
        (text("email"), bigint("holders"), timestamp("conflict_since")),
    ),
    ("email",),
)


def stream_customer_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit customer records as they arrive, and aggregate the audit log by customer and rule."""
    inputs = InputReader(spark, data_dir)
    warehouse = build_audit_pipeline(
        Warehouse(spark, warehouse_dir), inputs.stream(CUSTOMERS), inputs.rules()
    ).drain()
    return (
        warehouse.read(LIVE_LOG)
        .groupBy(col("record_id").alias("customer_id"), "audit_rule_id")
        .agg(
            count("*").alias("violations"),
            F.min("created_time").alias("first_time"),
            F.max("created_time").alias("last_time"),
        )
    )


def stream_customer_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 customer history from a stream of records that may arrive out of order."""
    records = InputReader(spark, data_dir).stream(CUSTOMERS)
    return LIVE_CUSTOMERS.read(
        build_history_pipeline(Warehouse(spark, warehouse_dir), records).drain()
    )


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert customer profiles from a stream. A late record never overwrites a newer one."""
    inputs = InputReader(spark, data_dir)
    pipeline = build_profile_pipeline(
        Warehouse(spark, warehouse_dir),
        inputs.stream(CUSTOMERS),
        inputs.table(DIM_PROFILE),
    )
    return LIVE_PROFILES.read(pipeline.drain())


def stream_email_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a second customer uses an email, regardless of how far apart their records arrive."""
    records = InputReader(spark, data_dir).stream(CUSTOMERS)
    return EMAIL_CONFLICT_ALERTS.read(
        build_email_alert_pipeline(Warehouse(spark, warehouse_dir), records).drain()
    )


def build_audit_pipeline(
    warehouse: Warehouse, records: DataFrame, catalog: RuleCatalog
) -> MicroBatchPipeline:
    """Build a pipeline that routes records to the clean or failed table and logs violations.

    Invalid rules raise an error before the stream starts.
    """
    rules = catalog.checked(CUSTOMERS, records)

    def route_batch(commit: Commit, batch_df: DataFrame) -> None:
        failed_df = commit.append(FAILED_RECORDS, batch_df.filter(violates_any(rules)))
        run_concurrently(
            commit.spark,
            lambda: commit.append(CLEAN_RECORDS, batch_df.filter(~violates_any(rules))),
            lambda: commit.append(
                LIVE_LOG, build_log_entries(CUSTOMERS, failed_df, rules)
            ),
        )

    return MicroBatchPipeline("customer_audit", warehouse, records, route_batch)


def build_history_pipeline(
    warehouse: Warehouse, records: DataFrame
) -> MicroBatchPipeline:
    """Build a pipeline that maintains SCD Type 2 customer history.

    Records resent without changes are also retained, since a late record can turn one into a new version.
    """
    view = KeyedView(CUSTOMER_RECORDS, LIVE_CUSTOMERS, CUSTOMER_HISTORY.versions)

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        view.add(
            commit,
            max_per_key(
                batch_df, ["customer_id", START_COLUMN], CUSTOMER_TRACKED_COLUMNS
            ),
        )

    return MicroBatchPipeline(
        "customer_history",
        warehouse,
        CUSTOMER_HISTORY.dated(with_address_columns(records)),
        merge_batch,
    )


def build_profile_pipeline(
    warehouse: Warehouse, records: DataFrame, initial_profiles: DataFrame
) -> MicroBatchPipeline:
    """Build a pipeline that upserts each customer's latest profile with its `as_of` timestamp.

    A new table is seeded from `initial_profiles`, which have no timestamp.
    """

    def upsert(commit: Commit, profiles: DataFrame) -> None:
        LIVE_PROFILES.put(
            commit, max_per_key(profiles, CUSTOMERS.key, LIVE_PROFILES.precedence)
        )

    if not warehouse.has(LIVE_PROFILES.log):
        with warehouse.commit() as commit:
            upsert(
                commit,
                conform_to_schema(
                    initial_profiles.filter(none_null(CUSTOMERS.key)),
                    LIVE_PROFILES.current,
                ),
            )
    updates_df = records.filter(
        none_null(["customer_id", "created_time"])
    ).withColumnRenamed("created_time", "as_of")
    return MicroBatchPipeline(
        "customer_profiles",
        warehouse,
        updates_df.select(*LIVE_PROFILES.current.columns),
        upsert,
    )


def build_email_alert_pipeline(
    warehouse: Warehouse, records: DataFrame
) -> MicroBatchPipeline:
    """Build a pipeline that maintains one alert per shared email. A null customer id counts as one customer."""
    view = KeyedView(EMAIL_HOLDERS, EMAIL_CONFLICT_ALERTS, _find_email_conflicts)
    uses = records.filter(col("email").isNotNull()).select(*EMAIL_HOLDERS.columns)
    return MicroBatchPipeline(
        "email_conflicts",
        warehouse,
        uses,
        lambda commit, batch_df: view.add(commit, _get_earliest_email_uses(batch_df)),
    )


def _get_earliest_email_uses(uses: DataFrame) -> DataFrame:
    return min_per_key(uses, ["email", "customer_id"], ["created_time"])


def _find_email_conflicts(uses: DataFrame) -> DataFrame:
    """Return emails shared by multiple customers. `conflict_since` is the time of the second customer's first use."""
    first_uses = _get_earliest_email_uses(uses)
    shared_emails = (
        first_uses.groupBy("email")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Spark also applies the rank filter before the shuffle, so each task shuffles at most two customers per email.
    rank = row_number().over(
        Window.partitionBy("email").orderBy(asc_nulls_last("created_time"))
    )
    second_customers = first_uses.withColumn("place", rank).filter("place = 2")
    return shared_emails.join(
        second_customers.select("email", col("created_time").alias("conflict_since")),
        "email",
    )
