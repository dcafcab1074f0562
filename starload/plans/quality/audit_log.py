"""The audit log: one row per violation, partitioned by check.

The log is append-only. Each entry stores a `row_hash` of the violating data, which lets reruns skip violations that
are already logged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from starload.functions.columns import format_key
from starload.functions.hashing import change_hash
from starload.model.constraints import UniqueConstraint
from starload.model.retail import AUDIT_LOG
from starload.model.schema import Feed
from starload.operators.dedup import min_per_key
from starload.operators.rules import Rule, violations
from starload.plans.feeds import fingerprint
from starload.sources.warehouse import Commit

# Columns returned in audit reports, and the key that identifies a violation.
REPORT_COLUMNS = ("record_id", "table_name", "audit_rule_id", "description")
VIOLATION_KEY = ["audit_rule_id", "row_hash"]


def log_violations(
    commit: Commit,
    feed: Feed,
    rows: DataFrame,
    rules: Sequence[Rule],
    delivery: date | None = None,
    batch: str = "",
) -> DataFrame:
    """Log one entry per row and violated rule, and return the entries, including those already logged.

    Duplicate rows each get an entry, in every delivery; only occurrences beyond those already logged for that delivery
    are appended. If all rows belong to one delivery, pass `delivery` to avoid scanning the rest of the log.
    """
    check_name = f"{feed.name}_rules"
    entries = build_log_entries(feed, rows, rules).select(*AUDIT_LOG.columns)
    if check_name not in commit.partitions(AUDIT_LOG):
        return _append(commit, entries, check_name, batch)
    existing_entries = commit.read(AUDIT_LOG, partitions=[check_name])
    if delivery:
        existing_entries = existing_entries.filter(col("load_date") == delivery)
    # Ignore the description so that rewording a rule does not log its violations again.
    new_entries = entries.drop("description").exceptAll(
        existing_entries.drop("description")
    )
    descriptions = create_map(
        *(lit(text) for rule in rules for text in (rule.id, rule.description))
    )
    description = descriptions.cast("map<string, string>")[col("audit_rule_id")]
    _append(
        commit, new_entries.withColumn("description", description), check_name, batch
    )
    return entries


def log_first_violations(
    commit: Commit, feed: Feed, rows: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Like `log_violations` for deduplicated `rows`, but skip violations already logged for any delivery."""
    return _append_new_entries(
        commit, build_log_entries(feed, rows, rules), f"{feed.name}_rules"
    )


def log_conflicts(
    commit: Commit,
    constraint: UniqueConstraint,
    conflicting_rows: DataFrame,
    rule: Rule,
) -> DataFrame:
    """Log each conflicting (value, key) pair once, and return the entries, including those already logged."""
    dedup_columns = list(dict.fromkeys([constraint.column, *constraint.key]))
    entries = min_per_key(conflicting_rows, dedup_columns, ["load_date"]).select(
        format_key(constraint.key).alias("record_id"),
        lit(constraint.feed.landing.qualified_name).alias("table_name"),
        lit(rule.id).alias("audit_rule_id"),
        lit(rule.description).cast("string").alias("description"),
        "load_date",
        change_hash(*dedup_columns).alias("row_hash"),
    )
    return _append_new_entries(commit, entries, rule.id)


def build_log_entries(feed: Feed, rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with the audit log columns added."""
    source_columns = {
        "record_id": _record_id(feed),
        "table_name": lit(feed.landing.qualified_name),
    }
    return violations(rows, rules).withColumns(
        {**source_columns, "row_hash": change_hash(*feed.columns)}
    )


def _record_id(feed: Feed) -> Column:
    if not feed.key:
        return fingerprint(feed)
    return col(feed.key[0]) if len(feed.key) == 1 else format_key(feed.key)


def _append_new_entries(
    commit: Commit, entries: DataFrame, check_name: str
) -> DataFrame:
    entries = entries.select(*AUDIT_LOG.columns)
    if check_name not in commit.partitions(AUDIT_LOG):
        return _append(commit, entries, check_name)
    existing_keys = (
        commit.read(AUDIT_LOG, partitions=[check_name])
        .select(*VIOLATION_KEY)
        .distinct()
    )
    _append(commit, entries.join(existing_keys, VIOLATION_KEY, "left_anti"), check_name)
    return entries


def _append(
    commit: Commit, entries: DataFrame, check_name: str, batch: str = ""
) -> DataFrame:
    # Violations are rare, so rebalance to avoid writing small files from every scan task.
    return commit.append(
        AUDIT_LOG,
        entries.hint("rebalance", "load_date"),
        batch,
        partition_by=lit(check_name),
    )
