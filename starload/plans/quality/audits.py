"""Audit feeds against the stored rules.

Each audit validates its rules before writing, logs every violation and quarantines one example of each failing record.
The feed is not modified. The log and quarantine are committed atomically, and reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starload.model.retail import CUSTOMERS, PRODUCTS, SALES
from starload.model.schema import Feed
from starload.operators.frames import cached
from starload.operators.rules import Rule, failing_rows
from starload.plans.quality.audit_log import REPORT_COLUMNS, log_violations
from starload.plans.quality.quarantine import quarantine_failures, init_quarantine
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Commit, Warehouse


def audit_customer_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit the customer feed and return its violations, each logged under its customer id."""
    return _audit_feed(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), CUSTOMERS
    )


def audit_product_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit the product feed and return its violations, each logged under its product id and SKU."""
    return _audit_feed(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), PRODUCTS
    )


def audit_sales_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit the sales feed and return its violations, each logged under the hash of the product sold."""
    return _audit_feed(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), SALES
    )


def audit_rows(
    commit: Commit,
    feed: Feed,
    rows: DataFrame,
    rules: Sequence[Rule],
    log: Callable[..., DataFrame],
) -> DataFrame:
    """Quarantine and log the failing rows in a single scan of `rows`, and return the entries produced by `log`."""
    with cached(failing_rows(rows, rules)) as invalid_rows:
        quarantine_failures(commit, feed, invalid_rows, rules)
        return log(commit, feed, invalid_rows, rules)


def _audit_feed(inputs: InputReader, warehouse: Warehouse, feed: Feed) -> DataFrame:
    rows = inputs.feed(feed)
    rules = inputs.rules().checked(feed, rows)
    with init_quarantine(inputs, warehouse, feed).commit() as commit:
        return audit_rows(commit, feed, rows, rules, log_violations).select(
            *REPORT_COLUMNS
        )
