"""Readers for the input folder, which has one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starload.model.retail import AUDIT_RULES
from starload.model.schema import Feed, Table
from starload.operators.rules import RuleCatalog
from starload.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.starload.streamBatchBytes"
DEFAULT_BATCH_BYTES = str(64 << 30)


@dataclass(frozen=True)
class InputReader:
    """Read-only access to input tables using their declared schemas. Missing columns are read as null."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def table(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def feed(self, feed: Feed) -> DataFrame:
        return self.table(feed.delivered)

    def stream(self, feed: Feed) -> DataFrame:
        """Read the feed's existing and newly arriving files as a stream."""
        path = self.path(feed.delivered)
        if not Folder(self.spark, path).exists():
            # A file stream requires a directory or glob, so wrap a single file's name in braces to make it a glob.
            path = f"{self.folder}/{{{feed.name}.parquet}}"
        return (
            file_stream_reader(self.spark).schema(feed.delivered.schema).parquet(path)
        )

    def rules(self) -> RuleCatalog:
        return RuleCatalog.from_rows(self.table(AUDIT_RULES))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a backlog of files in micro-batches of bounded size."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    # By default, Spark silently skips files modified more than a week before the newest file it has seen.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
