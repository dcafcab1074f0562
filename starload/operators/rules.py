"""Metadata-driven data quality rules, compiled to expressions that evaluate all of a feed's rules in one scan.

Rule conditions are SQL executed with the job's privileges, so protect the catalog as you would source code.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from starload.functions.columns import any_of
from starload.model.schema import Feed
from starload.operators.frames import create_literal_df

RULE_COLUMNS = ("audit_rule_id", "audit_rule_name", "description", "sql_constraint")
MAX_RULES_CONF_KEY = "spark.starload.maxRules"
DEFAULT_MAX_RULES = 10_000


class RuleError(ValueError):
    """Raised when the rule catalog is invalid, or a required rule is missing or invalid."""


@dataclass(frozen=True)
class Rule:
    """A data quality rule, violated when `condition` is true. A null result or missing condition is not a violation."""

    id: str
    name: str | None
    description: str | None
    condition: str | None

    def applies_to(self, feed: Feed) -> bool:
        return self.id.lower().startswith(feed.rule_prefix)

    def broken(self) -> Column:
        # The newline prevents a trailing SQL comment from commenting out the closing parenthesis.
        return lit(False) if self.condition is None else expr(f"({self.condition}\n)")

    def defect(self, df: DataFrame) -> str | None:
        """Return the reason the condition cannot be evaluated on `df`, or None if it is valid. Reads no data."""
        if self.condition is None:
            return None
        try:
            result_type = (
                df.filter(self.condition).select(self.broken()).schema[0].dataType
            )
        except AnalysisException as error:
            return str(error).strip().splitlines()[0]
        return (
            None
            if result_type == BooleanType()
            else f"it gives {result_type.simpleString()}, not true or false"
        )


class RuleCatalog:
    """A collection of rules sorted by ID. IDs must be unique and non-null."""

    def __init__(self, rules: Iterable[Rule]):
        rules = list(rules)
        id_counts = Counter(rule.id for rule in rules)
        if None in id_counts:
            raise RuleError("a rule has no id")
        if duplicate_ids := sorted(
            rule_id for rule_id, count in id_counts.items() if count > 1
        ):
            raise RuleError(f"rule ids are repeated: {', '.join(duplicate_ids)}")
        self._by_id = {
            rule.id: rule for rule in sorted(rules, key=lambda rule: rule.id)
        }

    @classmethod
    def from_rows(cls, df: DataFrame) -> RuleCatalog:
        """Load the catalog from a rule table. Rules are embedded in query plans, so oversized tables are rejected."""
        max_rules = int(
            df.sparkSession.conf.get(MAX_RULES_CONF_KEY, str(DEFAULT_MAX_RULES))
        )
        rule_rows = df.select(*RULE_COLUMNS).take(max_rules + 1)
        if len(rule_rows) > max_rules:
            raise RuleError(
                f"the catalog holds more than {max_rules} rules; raise {MAX_RULES_CONF_KEY} to use it"
            )
        return cls(Rule(*row) for row in rule_rows)

    def to_rows(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            [astuple(rule) for rule in self],
            ", ".join(f"{name} string" for name in RULE_COLUMNS),
        )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._by_id.values())

    def __getitem__(self, rule_id: str) -> Rule:
        if rule_id not in self._by_id:
            raise RuleError(f"the catalog has no rule {rule_id!r}")
        return self._by_id[rule_id]

    def for_feed(self, feed: Feed) -> list[Rule]:
        return [rule for rule in self if rule.applies_to(feed)]

    def checked(self, feed: Feed, df: DataFrame) -> list[Rule]:
        """Return the feed's rules after validating each condition against the schema of `df`."""
        rules = self.for_feed(feed)
        errors = [f"{rule.id}: {error}" for rule in rules if (error := rule.defect(df))]
        if errors:
            raise RuleError(f"rules cannot run on {feed.name}:\n" + "\n".join(errors))
        return rules


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates any rule."""
    return any_of(rule.broken() for rule in rules).eqNullSafe(True)


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, using a plain OR of the conditions to allow predicate pushdown."""
    return df.filter(any_of(rule.broken() for rule in rules))


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, with that rule's `audit_rule_id` and `description`."""
    entries = (
        when(rule.broken(), struct(lit(rule.id), lit(rule.description).cast("string")))
        for rule in rules
    )
    violated_rules = array(*entries).cast(
        "array<struct<audit_rule_id: string, description: string>>"
    )
    return failing_rows(df, rules).select("*", inline(array_compact(violated_rules)))


def violated_rule_ids(rules: Sequence[Rule]) -> Column:
    """Aggregate the IDs of the rules violated by any row in the group into a comma-separated list, in `rules` order."""
    return concat_ws(",", *(when(bool_or(rule.broken()), rule.id) for rule in rules))
