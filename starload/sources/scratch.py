"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starload.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_scope: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec if set, otherwise Zstandard level 1 for smaller files than Snappy."""
    if df.sparkSession.conf.get(CODEC_SETTING, None):
        return df.write
    return df.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating lineage and giving Spark accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    parquet_writer(df).parquet(path)
    if (scratch_tables := _scope.get()) is not None:
        parent, _, name = path.rpartition("/")
        scratch_tables.append((Folder(spark, parent), name))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that `materialize` wrote within this context."""
    scratch_tables = []
    token = _scope.set(scratch_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for parent, name in scratch_tables:
            parent.delete(name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starload-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
