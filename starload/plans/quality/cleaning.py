"""Strict data cleansing for consumers that prioritize correctness over completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload.model.retail import CUSTOMERS
from starload.model.schema import LANDING_LAYER, Table, bigint, text
from starload.operators.checks import find_uniqueness_violations
from starload.operators.dedup import drop_duplicates
from starload.operators.frames import union_all
from starload.operators.rules import violates_any
from starload.operators.skew import HotKeys
from starload.plans.parallel import run_concurrently
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Warehouse

CLEAN_CUSTOMERS = Table(LANDING_LAYER, "customer_clean", CUSTOMERS.delivered.fields)
REMOVED_CUSTOMERS = Table(
    LANDING_LAYER,
    "customer_removed",
    (*CUSTOMERS.delivered.fields, text("removed_by"), bigint("copies")),
)


def clean_customer_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate customer records, drop those that violate a rule, then drop any that still violate email uniqueness.

    Rejected rows go to `customer_removed`, tagged with the rejecting stage: 'repeat', 'rule' or 'shared_email'.
    Identical rows are stored there once, so the sum of `copies` plus the clean row count equals the input row count.
    """
    inputs = InputReader(spark, data_dir)
    customers = inputs.feed(CUSTOMERS)
    rules = inputs.rules().checked(CUSTOMERS, customers)

    # Deduplication leaves one row per record and delivery, which bounds the size of each window partition.
    first_load_date = F.min("load_date").over(Window.partitionBy(*CUSTOMERS.columns))
    flagged_rows = materialize(
        drop_duplicates(customers, customers.columns).withColumns(
            {
                "is_first": col("load_date") == first_load_date,
                "fails": violates_any(rules),
            }
        )
    )
    duplicates = flagged_rows.withColumn(
        "copies", col("copies") - col("is_first").cast("int")
    ).filter("copies > 0")
    deduplicated = flagged_rows.filter("is_first").withColumn("copies", lit(1))
    valid_rows = deduplicated.filter("NOT fails")
    shared_emails = materialize(
        find_uniqueness_violations(valid_rows, "email", CUSTOMERS.key)
    )
    hot_keys = HotKeys.of(valid_rows, ["email"])

    conflicting_rows = hot_keys.join(valid_rows, shared_emails, "left_semi")
    rejected_by_stage = {
        "repeat": duplicates,
        "rule": deduplicated.filter("fails"),
        "shared_email": conflicting_rows,
    }
    rejected_rows = union_all(
        rows.withColumn("removed_by", lit(stage))
        for stage, rows in rejected_by_stage.items()
    )
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.replace(
                CLEAN_CUSTOMERS, hot_keys.join(valid_rows, shared_emails, "left_anti")
            ),
            lambda: commit.replace(REMOVED_CUSTOMERS, rejected_rows),
        )
    return warehouse.read(CLEAN_CUSTOMERS)
