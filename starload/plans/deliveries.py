"""Process a backlog one delivery at a time without a full scan per delivery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, xxhash64

from starload.model.schema import Table
from starload.operators.frames import union_all
from starload.sources.warehouse import Commit, Snapshot


@dataclass(frozen=True)
class StagedAppends:
    """Stages a whole backlog in a single write, then appends it to `target` one delivery at a time."""

    stage: Table
    target: Table

    def write(self, commit: Commit, rows: DataFrame, partition: Column) -> list[date]:
        """Overwrite the staging table with `rows`, partitioned by delivery and the target's `partition`. Return the delivery dates.

        Rows are written without a shuffle, so each task should hold rows for only a few output partitions.
        """
        labelled_df = rows.withColumn("_label", concat_ws("_", "load_date", partition))
        commit.replace(self.stage, labelled_df, partition_by=col("_label"))
        return sorted(
            {
                date.fromisoformat(label.partition("_")[0])
                for label in commit.partitions(self.stage)
            }
        )

    def append(self, commit: Commit, delivery: date, batch: str) -> DataFrame:
        """Attach one delivery's staged partitions to the target without copying data, and return its rows."""
        prefix = f"{delivery}_"
        partition_map = {
            label: label.removeprefix(prefix)
            for label in commit.partitions(self.stage)
            if label.startswith(prefix)
        }
        commit.attach(self.stage, self.target, batch, partition_map)
        return commit.read(self.stage, partitions=partition_map)


class DeliveryCheckpoint:
    """Tracks a checksum for each delivery a job has completed, stored in the warehouse's progress state under `name`."""

    def __init__(self, name: str):
        self.name = name
        self.checksums: dict[date, str] = {}

    def open_pending(self, commit: Commit, *feeds: DataFrame) -> list[date]:
        """Clear the checkpoint entries of pending deliveries and return their dates in ascending order.

        A delivery is pending if it is new or its rows have changed, e.g. because of a late-arriving file. All later
        deliveries are then reloaded too, so they still take precedence. Detection takes one scan and shuffles no raw rows.
        """
        hashes_df = union_all(
            df.select("load_date", xxhash64(*df.columns).alias("hash")) for df in feeds
        )
        # Summing full hashes would overflow a bigint, and wide decimals are slow to add, so sum three bit ranges separately.
        hash_parts = (
            "shiftright(hash, 44)",
            f"shiftright(hash, 22) & {2**22 - 1}",
            f"hash & {2**22 - 1}",
        )
        sums_df = hashes_df.groupBy("load_date").agg(
            count("*"), *(F.sum(expr(part)) for part in hash_parts)
        )
        self.checksums = {
            delivery: f"{row_count}:{(high << 44) + (middle << 22) + low}"
            for delivery, row_count, high, middle, low in sorted(sums_df.collect())
        }
        saved_checksums = commit.progress(self.name, {})
        pending = list(
            dropwhile(
                lambda day: saved_checksums.get(str(day)) == self.checksums[day],
                self.checksums,
            )
        )
        commit.record_progress(
            self.name, saved_checksums | dict.fromkeys(map(str, pending))
        )
        return pending

    def record(self, commit: Commit, delivery: date) -> None:
        """Mark a pending delivery as completed."""
        commit.record_progress(
            self.name,
            commit.progress(self.name) | {str(delivery): self.checksums[delivery]},
        )


def split_by_delivery(commit: Commit, table: Table, rows: DataFrame) -> None:
    """Overwrite `table` with `rows`, one partition per delivery."""
    commit.replace(table, rows, partition_by=col("load_date"))


def read_delivery(snapshot: Snapshot, table: Table, delivery: date) -> DataFrame:
    """Read one delivery's partition from a table written by `split_by_delivery`."""
    return snapshot.read(table, partitions=[delivery.isoformat()])
