"""Structured Streaming pipeline that writes each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from starload.sources.scratch import scratch_scope
from starload.sources.warehouse import Commit, Warehouse

# State never expires, so use RocksDB to keep it off the JVM heap. Explicit session settings override these defaults.
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatchPipeline:
    """Runs `apply` on each micro-batch of `rows`, in a single commit that also records the batch ID.

    After a crash Spark replays the last batch, and the recorded ID shows whether it was already committed. The
    checkpoint is stored inside the warehouse. If the two are out of sync, for example after a rollback, the query
    fails instead of skipping rows.

    Scratch tables are cleaned up after each batch, and modified tables are compacted as their directories accumulate.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply: Callable[[Commit, DataFrame], object]

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the query. Accepts `DataStreamWriter.trigger` arguments, e.g. processingTime='1 minute'."""
        checkpoint_dir = f"{self.warehouse.root}/_checkpoints/{self.name}"
        writer = self.rows.writeStream.foreachBatch(self._commit_once).option(
            "checkpointLocation", checkpoint_dir
        )
        with _start_lock, _use_default_settings(self.rows.sparkSession, STATE_SETTINGS):
            return writer.outputMode("update").trigger(**trigger).start()

    def drain(self) -> Warehouse:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self.warehouse

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        self.warehouse.refresh()
        progress_key = f"stream/{self.name}"
        committed_id = self.warehouse.progress(progress_key, -1)
        if batch_id not in (committed_id, committed_id + 1):
            raise RuntimeError(
                f"stream {self.name} is at batch {batch_id}, but its warehouse at batch {committed_id}"
            )
        if batch_id == committed_id:
            # This batch is already committed, but must still be consumed so stateful operators update their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.warehouse.commit() as commit:
            self.apply(commit, batch)
            for table in commit.tables():
                if commit.locations(table) != self.warehouse.locations(table):
                    commit.compact(table)
            commit.record_progress(progress_key, batch_id)


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], arrival_col: str
) -> DataFrame:
    """Deduplicate on `key_cols`, emitting each key in its first micro-batch with its minimum `arrival_col` there.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. It emits a group in every batch
    that updates it, so a group is new only if all of its rows have the same batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_seen", current_timestamp())
    is_new = F.min("_seen") == F.max("_seen")
    aggregated_df = timestamped_df.groupBy(*key_cols).agg(
        F.min(arrival_col).alias(arrival_col), is_new.alias("_new")
    )
    return aggregated_df.filter("_new").drop("_new")


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
