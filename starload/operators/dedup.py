"""Deduplication and selection of one row per key.

These operators use aggregations rather than window functions. Map-side partial aggregation reduces each group to one
row per task before the shuffle, so large groups cost no more than small ones. Nulls group together and sort first;
strings sort by code point.

Deduplication is the exception. Most of its groups have a single row, so partial aggregation would buffer a task's whole
input without reducing it. For large tables, only hot keys are pre-aggregated; the remaining rows are aggregated after a
shuffle into partitions of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starload.functions.measures import total
from starload.operators.frames import union_all
from starload.operators.skew import HotKeys, compute_task_count

# Repartitions by some or all of the deduplication key columns. A partition count of None lets Spark choose.
Partitioner = Callable[[DataFrame, int | None], DataFrame]


def grouped_by(*columns: str) -> Partitioner:
    """Return a hash partitioner on `columns`, so a later join or window on them needs no further shuffle."""
    return lambda df, num_tasks: (
        df.repartition(num_tasks, *columns) if num_tasks else df.repartition(*columns)
    )


def range_partitioner(*columns: str) -> Partitioner:
    """Return a range partitioner on `columns`.

    If the target table's partitioning follows the same order, each task writes to only a few table partitions.
    """
    key = list(dict.fromkeys(columns))
    return lambda df, num_tasks: (
        df.repartitionByRange(num_tasks, *key)
        if num_tasks
        else df.repartitionByRange(*key)
    )


def max_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the maximum tuple of `order_by` columns for each key, plus any named aggregates."""
    return _select_one_per_key(df, key, order_by, F.max, aggs)


def min_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the minimum tuple of `order_by` columns for each key, plus any named aggregates."""
    return _select_one_per_key(df, key, order_by, F.min, aggs)


def drop_duplicates(
    df: DataFrame, key: Sequence[str], layout: Partitioner | None = None
) -> DataFrame:
    """Deduplicate on `key`, keeping all columns and adding the number of input rows per key as `copies`.

    The row that sorts first by the non-key columns is kept, so the result does not depend on row order.
    """
    non_key_columns = [name for name in df.columns if name not in key]

    def aggregate(input_df: DataFrame) -> DataFrame:
        return min_per_key(input_df, key, non_key_columns, copies=total("copies"))

    counted_df = df.withColumn("copies", lit(1).cast("bigint"))
    return _deduplicate_with(counted_df, key, aggregate, layout).select(
        *df.columns, "copies"
    )


def find_new_distinct_rows(
    df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    arrival: str,
    layout: Partitioner | None = None,
) -> DataFrame:
    """Return the distinct `key` values in `df` that are not in `target_df`, each with its earliest `arrival`.

    A single aggregation over both sides performs the deduplication and a null-safe anti-join. Partition sizing and
    skew detection use only `df`, so prefilter `target_df` if it is much larger.
    """
    incoming = df.select(*key, arrival, lit(False).alias("_stored"))
    existing = target_df.select(*key, lit(True).alias("_stored"))

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*key).agg(
            F.min(arrival).alias(arrival), F.max("_stored").alias("_stored")
        )

    deduplicated = _deduplicate_with(incoming, key, aggregate, layout, existing)
    return deduplicated.filter(~col("_stored")).drop("_stored")


def find_rows_to_insert(
    df: DataFrame, target_df: DataFrame, key_expr: Column, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows for an insert-if-absent: the first by `order_by` for each `key_expr` value not in `target_df`.

    Pass `key_expr` as a struct for null-safe matching of its fields.
    """
    candidates = min_per_key(
        df.withColumn("_identity", key_expr), ["_identity"], order_by
    )
    return candidates.join(
        target_df.select(key_expr.alias("_identity")), "_identity", "left_anti"
    ).drop("_identity")


def _deduplicate_with(
    df: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    layout: Partitioner | None,
    *extra_dfs: DataFrame,
) -> DataFrame:
    """Reduce `df` and `extra_dfs` to one row per `key`. `aggregate` must accept its own output as input."""
    num_tasks = compute_task_count(df)
    if not num_tasks:
        combined = union_all([df, *extra_dfs])
        return aggregate(layout(combined, None) if layout else combined)
    hot_keys = HotKeys.of(df, key)
    parts = (
        [df.filter(~hot_keys.is_hot()), aggregate(df.filter(hot_keys.is_hot()))]
        if hot_keys
        else [df]
    )
    return aggregate(
        (layout or grouped_by(*key))(union_all([*parts, *extra_dfs]), num_tasks)
    )


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    order_by = [name for name in dict.fromkeys(order_by) if name not in key]
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    if len(order_by) <= 1:
        # Avoiding a struct lets Spark use hash aggregation instead of sort aggregation.
        return df.groupBy(*key).agg(
            *(agg_func(name).alias(name) for name in order_by), *agg_exprs
        )
    aggregated = df.groupBy(*key).agg(
        agg_func(struct(*order_by)).alias("_row"), *agg_exprs
    )
    return aggregated.select(*key, "_row.*", *aggs)
