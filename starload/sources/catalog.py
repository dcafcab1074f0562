"""Expose warehouse layers as Spark catalog databases for SQL queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from starload.model.schema import Table
from starload.sources.warehouse import Snapshot


def register_views(snapshot: Snapshot) -> None:
    """Create or replace a `layer.table` view for each table. Views are pinned to this snapshot until re-registered."""
    for table in snapshot.tables():
        snapshot.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.layer}`")
        query = " UNION ALL ".join(_build_select_queries(snapshot, table))
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW `{table.layer}`.`{table.name}` AS {query}"
        )


def _build_select_queries(snapshot: Snapshot, table: Table) -> Iterator[str]:
    def build_select(available_columns: Iterable[str]) -> str:
        return f"SELECT {', '.join(table.select_list(available_columns))}"

    def build_from(location: str) -> str:
        return f"FROM parquet.`{location.replace('`', '``')}`"

    yield f"({build_select(())} LIMIT 0)"
    prefix = f"{snapshot.root}/"
    locations = snapshot.locations(table)
    if managed_paths := ",".join(
        location.removeprefix(prefix)
        for location in locations
        if location.startswith(prefix)
    ):
        yield f"{build_select(table.columns)} {build_from(prefix + '{' + managed_paths + '}')}"
    for external_path in (
        location for location in locations if not location.startswith(prefix)
    ):
        yield f"{build_select(snapshot.spark.read.parquet(external_path).columns)} {build_from(external_path)}"
