"""Uniqueness checks: each value must map to a single business key across all loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from starload.functions.columns import format_key
from starload.model.constraints import (
    UNIQUE_EMAIL,
    UNIQUE_ORDER,
    UNIQUE_SKU,
    UniqueConstraint,
)
from starload.model.retail import (
    AUDIT_LOG,
    AUDIT_RULES,
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    QUARANTINE_TABLES,
    SALES,
    get_feed_by_table,
)
from starload.model.schema import Feed
from starload.operators.checks import find_uniqueness_violations
from starload.operators.frames import cached, create_literal_df
from starload.operators.rules import Rule, RuleCatalog
from starload.operators.skew import HotKeys, salted_join
from starload.plans.parallel import run_concurrently
from starload.plans.quality.audit_log import REPORT_COLUMNS, log_conflicts
from starload.plans.quality.quarantine import (
    add_to_quarantine,
    record_identity,
    init_quarantine,
)
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Warehouse

ORDER_RULE = Rule(
    UNIQUE_ORDER.rule_id,
    "shared_order_id",
    "Several customers or days share this order id.",
    None,
)

CONFIGURED_CHECKS = (
    replace(UNIQUE_EMAIL, enforce=True),
    replace(UNIQUE_SKU, key=("product_id",)),
    replace(UNIQUE_ORDER, enforce=True),
)
ENFORCE_BY_MODE = {"warning": False, "error": True}

CHECK_REPORT_SCHEMA = (
    "feed string, audit_rule_id string, conflicts bigint, log_rows bigint, quarantine_rows bigint, "
    "rows_removed bigint, rows_kept bigint"
)


class UniqueCheckResult(NamedTuple):
    """Result of a uniqueness check: the duplicate `values`, audit log `entries` and retained rows (`kept`)."""

    values: DataFrame
    entries: DataFrame
    kept: DataFrame


def unique_email_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check email uniqueness in warning mode: log and quarantine violations, and return the audit log entries."""
    inputs = InputReader(spark, data_dir)
    customers = inputs.feed(CUSTOMERS)
    rule = inputs.rules()[UNIQUE_EMAIL.rule_id]
    with init_quarantine(
        inputs, Warehouse(spark, warehouse_dir), CUSTOMERS
    ).commit() as commit:
        return check_unique(commit, UNIQUE_EMAIL, customers, rule).entries.select(
            *REPORT_COLUMNS
        )


def unique_email_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert customers who share an email into the quarantine table if not already present, and return the table."""
    inputs = InputReader(spark, data_dir)
    customers = inputs.feed(CUSTOMERS)
    violations = salted_join(
        customers,
        find_uniqueness_violations(customers, "email", CUSTOMERS.key),
        ["email"],
        "left_semi",
    )
    with init_quarantine(
        inputs, Warehouse(spark, warehouse_dir), CUSTOMERS
    ).commit() as commit:
        return add_to_quarantine(
            commit, CUSTOMERS, violations, record_identity(CUSTOMERS)
        )


def unique_sku_enforce(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log, quarantine and remove records whose SKU maps to multiple products, and return the remaining records."""
    inputs = InputReader(spark, data_dir)
    products = inputs.feed(PRODUCTS)
    rule = inputs.rules()[UNIQUE_SKU.rule_id]
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        check_unique(commit, replace(UNIQUE_SKU, enforce=True), products, rule)
    return warehouse.read(PRODUCTS.working_copy).drop("copies")


def unique_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting keys and their row counts for each order id with multiple (customer, date) keys."""
    sales = InputReader(spark, data_dir).feed(SALES).filter(col("order_id").isNotNull())
    key_counts = materialize(
        sales.groupBy("order_id", *UNIQUE_ORDER.key).agg(count("*").alias("row_count"))
    )
    conflicts = (
        key_counts.groupBy("order_id")
        .agg(count("*").alias("owners"))
        .filter("owners > 1")
    )
    return salted_join(key_counts, conflicts, ["order_id"], "inner").select(
        "order_id",
        *UNIQUE_ORDER.key,
        format_key(UNIQUE_ORDER.key).alias("record_id"),
        "owners",
        "row_count",
    )


def configured_unique_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enforce unique emails and order ids, warn about duplicate SKUs, and return row counts for each check.

    The order id rule is added to the warehouse's copy of the rule catalog, unless the catalog already defines it.
    """
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = RuleCatalog(
        {rule.id: rule for rule in (ORDER_RULE, *inputs.rules())}.values()
    )
    report = run_unique_checks(
        warehouse,
        {feed: inputs.feed(feed) for feed in FEEDS},
        catalog,
        CONFIGURED_CHECKS,
    )
    with warehouse.commit() as commit:
        commit.replace(AUDIT_RULES, catalog.to_rows(spark))
    return report


def chosen_unique_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: str = CUSTOMERS.name,
    column: str = UNIQUE_EMAIL.column,
    key: Sequence[str] = UNIQUE_EMAIL.key,
    rule_id: str = UNIQUE_EMAIL.rule_id,
    mode: str = "warning",
) -> DataFrame:
    """Check that each `column` value in `feed` maps to one `key`, in 'warning' or 'error' mode, and return a report."""
    if mode not in ENFORCE_BY_MODE:
        raise ValueError(f"the mode is {' or '.join(ENFORCE_BY_MODE)}, not {mode}")
    inputs = InputReader(spark, data_dir)
    constraint = UniqueConstraint(
        rule_id, get_feed_by_table(feed), column, tuple(key), ENFORCE_BY_MODE[mode]
    )
    feeds = {constraint.feed: inputs.feed(constraint.feed)}
    return run_unique_checks(
        Warehouse(spark, warehouse_dir), feeds, inputs.rules(), [constraint]
    )


def run_unique_checks(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    catalog: RuleCatalog,
    constraints: Sequence[UniqueConstraint],
) -> DataFrame:
    """Run each check in its own commit, on the rows retained by earlier checks. Fail up front if a rule is missing."""
    rules = [catalog[constraint.rule_id] for constraint in constraints]
    remaining = dict(feeds)
    report = []
    for constraint, rule in zip(constraints, rules):
        df = remaining[constraint.feed]
        with warehouse.commit() as commit:
            duplicate_values, _, remaining[constraint.feed] = check_unique(
                commit, constraint, df, rule
            )
        audit_tables = (
            warehouse.read(AUDIT_LOG, partitions=[rule.id]),
            warehouse.read(QUARANTINE_TABLES[constraint.feed]),
        )
        tables_to_count = (
            duplicate_values,
            *audit_tables,
            df,
            remaining[constraint.feed],
        )
        *violation_counts, input_count, output_count = run_concurrently(
            warehouse.spark, *(table.count for table in tables_to_count)
        )
        report.append(
            (
                constraint.feed.name,
                rule.id,
                *violation_counts,
                input_count - output_count,
                output_count,
            )
        )
    return create_literal_df(warehouse.spark, report, CHECK_REPORT_SCHEMA)


def check_unique(
    commit: Commit, constraint: UniqueConstraint, df: DataFrame, rule: Rule
) -> UniqueCheckResult:
    """Log and quarantine the records that violate a unique constraint.

    If the constraint is enforced, overwrite the feed's working copy with `df` minus the violating rows. Every row with
    a conflicting value is dropped, including the first occurrence.
    """
    feed = constraint.feed
    duplicate_values = materialize(
        find_uniqueness_violations(df, constraint.column, constraint.key)
    )
    hot_keys = HotKeys.of(df, [constraint.column])
    # If the checked column is part of the business key, deduplicate on that key even when its other columns are null.
    dedup_key = (
        struct(*feed.key) if constraint.column in feed.key else record_identity(feed)
    )
    output_df = (
        commit.replace(
            feed.working_copy, hot_keys.join(df, duplicate_values, "left_anti")
        )
        if constraint.enforce
        else df
    )
    with cached(hot_keys.join(df, duplicate_values, "left_semi")) as violations:
        add_to_quarantine(
            commit, feed, violations.withColumn("broken_rules", lit(rule.id)), dedup_key
        )
        return UniqueCheckResult(
            duplicate_values,
            log_conflicts(commit, constraint, violations, rule),
            output_df,
        )
