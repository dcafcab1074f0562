"""Upserts that read and rewrite only the affected partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starload.model.schema import Table
from starload.operators.bloom import split_by_match
from starload.operators.frames import union_all
from starload.operators.skew import split_into_bounded_scans
from starload.sources.warehouse import Commit

BUCKETS_SETTING = "spark.starload.keyBuckets"
BUCKET_COUNT_KEY = "key_buckets"


def upsert_partitions(
    commit: Commit,
    table: Table,
    partition_expr: Column,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)` and return their rows.

    Pass `key_columns` if `merge_fn` only modifies rows whose key is in `changes_df`, to avoid shuffling the rest.
    """
    affected_partitions = collect_partition_values(changes_df, partition_expr)
    existing_df = commit.read(table, partitions=affected_partitions)
    passthrough_dfs = []
    if key_columns and (existing_partitions := list(commit.partitions(table))):
        overlapping_df = changes_df.filter(
            partition_expr.cast("string").isin(existing_partitions)
        )
        existing_df, unmatched_df = split_by_match(
            union_all(split_into_bounded_scans(existing_df)),
            overlapping_df,
            key_columns,
        )
        passthrough_dfs = [unmatched_df.withColumn("_partition", partition_expr)]
    merged_df = union_all(
        [
            _rebalance(merge_fn(existing_df, changes_df), partition_expr),
            *passthrough_dfs,
        ]
    )
    return commit.replace(
        table, merged_df, partition_by=col("_partition"), partitions=affected_partitions
    )


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values of `df`. The expression must be low-cardinality, e.g. a month or bucket."""
    return [
        row[0] for row in df.select(partition_expr.cast("string")).distinct().collect()
    ]


def append_partitions(
    commit: Commit, table: Table, partition_expr: Column, df: DataFrame
) -> DataFrame:
    """Append `df` by partition and return the written rows. Partitions are compacted as appends accumulate."""
    written_df = commit.append(
        table, _rebalance(df, partition_expr), partition_by=col("_partition")
    )
    commit.compact(table)
    return written_df


def key_bucket(commit: Commit, key_columns: Sequence[str]) -> Column:
    """Return a hash bucket expression for `key_columns`. The warehouse's bucket count is fixed on first use."""
    if commit.progress(BUCKET_COUNT_KEY) is None:
        default_buckets = commit.spark.sparkContext.defaultParallelism
        commit.record_progress(
            BUCKET_COUNT_KEY,
            int(commit.spark.conf.get(BUCKETS_SETTING, str(default_buckets))),
        )
    return pmod(xxhash64(*key_columns), lit(commit.progress(BUCKET_COUNT_KEY)))


def _rebalance(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Cluster rows by partition to write fewer files. Unlike `repartition`, this splits skewed ones across tasks."""
    return df.withColumn("_partition", partition_expr).hint("rebalance", "_partition")
