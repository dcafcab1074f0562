"""Rule catalog maintenance: build the default rules and check which stored rules can run on each feed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from starload.model.constraints import FEED_CONSTRAINTS, UNIQUE_EMAIL, UNIQUE_SKU
from starload.model.retail import AUDIT_RULES, FEEDS
from starload.model.schema import Feed
from starload.operators.frames import create_literal_df
from starload.operators.rules import Rule, RuleCatalog
from starload.sources.inputs import InputReader
from starload.sources.rule_store import RuleStore
from starload.sources.scratch import new_scratch_path


def rule_catalog_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate the rules to the rule store in two writes, the second of which adds the `sql_constraint` column.

    Returns the stored rules, each with its target feed (`applies_to`) and whether it can run on that feed (`runnable`).
    """
    inputs = InputReader(spark, data_dir)
    store = RuleStore(spark, store_dir or new_scratch_path(spark, "rules"))
    rules = inputs.table(AUDIT_RULES)
    store.write(rules.drop("sql_constraint"))
    store.write(
        store.read().join(
            rules.select("audit_rule_id", "sql_constraint"), "audit_rule_id"
        )
    )

    assignments = []
    for feed in FEEDS:
        rows = inputs.feed(feed)
        for rule in store.rules_for(feed.landing.qualified_name):
            assignments.append(
                (
                    rule.id,
                    feed.name,
                    rule.condition is not None and rule.defect(rows) is None,
                )
            )
    assignments_df = create_literal_df(
        spark, assignments, "audit_rule_id string, applies_to string, runnable boolean"
    )
    return (
        store.read()
        .join(assignments_df, "audit_rule_id", "left")
        .fillna(False, ["runnable"])
    )


def build_default_catalog() -> RuleCatalog:
    """Build the initial rule catalog for a new warehouse from the feeds' declared constraints."""
    uniqueness_rules = (
        Rule(
            constraint.rule_id,
            f"shared_{constraint.column}",
            f"Several {constraint.feed.subject}s share this value.",
            None,
        )
        for constraint in (UNIQUE_EMAIL, UNIQUE_SKU)
    )
    return RuleCatalog(
        [
            *(rule for feed in FEEDS for rule in _derive_feed_rules(feed)),
            *uniqueness_rules,
        ]
    )


def _derive_feed_rules(feed: Feed) -> Iterator[Rule]:
    constraints = FEED_CONSTRAINTS[feed]
    checks = [
        (
            f"invalid_{column}",
            f"The value of {column} is not allowed.",
            domain.broken_by(column),
        )
        for column, domain in constraints.domains.items()
    ]
    any_missing = " OR ".join(f"{column} IS NULL" for column in constraints.required)
    checks.append(
        (
            f"incomplete_{feed.subject}",
            f"One of {', '.join(constraints.required)} is missing.",
            any_missing,
        )
    )
    for rule_number, check in enumerate(checks, start=1):
        yield Rule(f"{feed.rule_prefix}{rule_number:02d}", *check)
    short_name = feed.rule_prefix.split("_")[1]
    yield Rule(
        f"drop_duplicate_{short_name}",
        f"repeated_{feed.subject}",
        "The record was sent more than once.",
        None,
    )
