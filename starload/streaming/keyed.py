"""Tables maintained by streaming upserts, writing only the keys that each batch changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starload.model.schema import Table, bigint
from starload.operators.skew import lookup_join, salted_join
from starload.plans.upserts import (
    append_partitions,
    key_bucket,
    collect_partition_values,
)
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Snapshot


@dataclass(frozen=True)
class MergeOnReadTable:
    """Stores the `current` table as a changelog that is merged on read and compacted as it grows.

    A key's current rows are those that rank highest by the `precedence` columns, with ties broken by the latest write.
    """

    current: Table
    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()

    @property
    def log(self) -> Table:
        return Table(
            self.current.layer,
            f"{self.current.name}_log",
            (*self.current.fields, bigint("change_no")),
        )

    def put(self, commit: Commit, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, replacing all existing rows for its keys unless they have higher precedence."""
        counter_key = f"changes/{self.log.qualified_name}"
        commit.record_progress(counter_key, commit.progress(counter_key, 0) + 1)
        commit.append(
            self.log,
            updates_df.withColumn("change_no", lit(commit.progress(counter_key))),
        )
        commit.compact(self.log, self._resolve)

    def read(self, snapshot: Snapshot) -> DataFrame:
        log_df = snapshot.read(self.log)
        return (
            self._resolve(log_df) if len(snapshot.locations(self.log)) > 1 else log_df
        ).select(*self.current.columns)

    def _resolve(self, log_df: DataFrame) -> DataFrame:
        version = struct(*self.precedence, "change_no")
        max_versions_df = log_df.groupBy(*self.key).agg(F.max(version).alias("_best"))
        return salted_join(log_df, max_versions_df, self.key, "inner").filter(
            version == col("_best")
        )


@dataclass(frozen=True)
class KeyedView:
    """Incrementally maintains `result` as a materialized view of `derive` over all rows in `received`.

    Each key's result must depend only on that key's rows. A late row can change any part of it, so the full history
    is retained. History is stored in a table because Spark's per-key state would load all rows of a hot key into one
    task. A key's result can be updated but not deleted.
    """

    received: Table
    result: MergeOnReadTable
    derive: Callable[[DataFrame], DataFrame]

    def add(self, commit: Commit, batch: DataFrame) -> None:
        """Append `batch` to the history and recompute the affected keys in a single scan of their hash buckets."""
        key_cols = self.result.key
        bucket = key_bucket(commit, self.result.key)
        is_initial_load = not commit.has(self.received)
        history_df = append_partitions(commit, self.received, bucket, batch)
        if not is_initial_load:
            affected_keys_df = materialize(history_df.select(*key_cols).distinct())
            stored_df = commit.read(
                self.received,
                partitions=collect_partition_values(affected_keys_df, bucket),
            )
            history_df = materialize(
                lookup_join(stored_df, affected_keys_df, key_cols, "left_semi")
            )
        self.result.put(commit, self.derive(history_df))
