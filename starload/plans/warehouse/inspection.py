"""Per-feed audits. Preparation is separate from execution, so an invalid rule fails the load before any write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starload.model.constraints import UNIQUE_EMAIL, UNIQUE_SKU, UniqueConstraint
from starload.model.schema import Feed
from starload.operators.rules import Rule, RuleCatalog
from starload.plans.quality.audit_log import log_first_violations
from starload.plans.quality.audits import audit_rows
from starload.plans.quality.uniqueness import check_unique
from starload.sources.warehouse import Commit


@dataclass(frozen=True)
class FeedAuditor:
    """Applies a feed's row-level and uniqueness rules. Failing rows are logged and quarantined, but not dropped."""

    feed: Feed
    rules: list[Rule]
    uniqueness: dict[UniqueConstraint, Rule]

    @classmethod
    def prepare(cls, catalog: RuleCatalog, feed: Feed, df: DataFrame) -> FeedAuditor:
        """Create an auditor for `feed`. Raises RuleError if a rule is missing or is not a valid condition on `df`."""
        uniqueness_rules = {
            constraint: catalog[constraint.rule_id]
            for constraint in (UNIQUE_EMAIL, UNIQUE_SKU)
            if constraint.feed == feed
        }
        return cls(feed, catalog.checked(feed, df), uniqueness_rules)

    def run(self, commit: Commit, df: DataFrame) -> None:
        """Audit distinct rows. Row rules run first, so a key failing both rule types is quarantined with an invalid row."""
        audit_rows(commit, self.feed, df, self.rules, log_first_violations)
        for constraint, rule in self.uniqueness.items():
            check_unique(commit, constraint, df, rule)
