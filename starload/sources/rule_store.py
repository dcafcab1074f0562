"""Storage for the rule catalog, separate from the warehouse so that rules can change without a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.model.retail import AUDIT_RULES, get_feed_by_table
from starload.model.schema import Table
from starload.operators.frames import conform_to_schema
from starload.operators.rules import Rule, RuleCatalog, RuleError
from starload.sources.warehouse import Warehouse


class RuleStore:
    """A versioned rule table that supports schema evolution. Every read uses the latest rows and schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, rules: DataFrame) -> None:
        """Overwrite the stored rules and schema with `rules`. Raise RuleError on a null or duplicate id."""
        _to_catalog(rules)
        with Warehouse(self.spark, self.root).commit() as commit:
            commit.replace(
                Table.from_schema(AUDIT_RULES.qualified_name, rules.schema), rules
            )

    def read(self) -> DataFrame:
        locations = Warehouse(self.spark, self.root).locations(AUDIT_RULES)
        if not locations:
            raise RuleError(f"no rules are stored under {self.root}")
        return self.spark.read.parquet(*locations)

    def catalog(self) -> RuleCatalog:
        return _to_catalog(self.read())

    def rules_for(self, table_name: str) -> list[Rule]:
        """Return a feed's rules by table name, optionally layer-qualified. Raise LookupError for an unknown feed."""
        feed = get_feed_by_table(table_name)
        return self.catalog().for_feed(feed)


def _to_catalog(rules: DataFrame) -> RuleCatalog:
    return RuleCatalog.from_rows(conform_to_schema(rules, AUDIT_RULES))
