"""Ordered per-key operations that stay parallel under key skew.

A window partitioned by key sorts all rows of a key in one task. Here the rows of hot keys are range-partitioned into
slices at quantiles of the ordering column, and each slice is its own window partition. Values that cross slices come
from a summary with one row per slice. All other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from starload.operators.frames import union_all
from starload.operators.skew import HotKeys, deterministic_salt
from starload.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Slice boundaries come from a bounded sample. They only affect how balanced the slices are, never the results.
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice.

    `over` applies the function over a window, either the rows of a slice or the slices of a key. `summarize` aggregates
    a slice to a single value, given the row order. `combine` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> SlicedWindowFunction:
    """Return `value` from the key's previous row. `value` must never be null, so wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: lag(v).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return `value` from the key's next row. `value` must never be null, so wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def min_value(value: Column) -> SlicedWindowFunction:
    """Return the minimum non-null `value` across all rows of the key."""

    def over(v: Column, window: WindowSpec) -> Column:
        return F.min(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return SlicedWindowFunction(value, over, lambda v, _: F.min(v), least)


def total_before(value: Column) -> SlicedWindowFunction:
    """Return the running total of `value` over the key's preceding rows, or 0 if there is nothing to sum."""

    def over(v: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(v).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    return SlicedWindowFunction(
        value,
        over,
        lambda v, _: F.sum(v),
        lambda subtotal, offset: subtotal + coalesce(offset, lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """A partitioning by key and `position`, a time or numeric column. `cuts` holds `cut_count` sorted slice boundaries."""

    hot: HotKeys
    position: str
    cuts: Column | None = None
    cut_count: int = 0

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], position: str) -> Timeline:
        """Build a timeline by sampling `rows`. It is correct for any data with these columns, and balanced for similar data."""
        hot_keys = HotKeys.of(rows, key)
        if not hot_keys:
            return cls(hot_keys, position)
        sample_size = SAMPLES_PER_SLICE * hot_keys.ways
        positions_df = rows.filter(hot_keys.is_hot()).select(position)
        sample_df = positions_df.sample(
            min(1.0, sample_size / hot_keys.estimated_rows), seed=0
        ).limit(2 * sample_size)
        sorted_positions = sample_df.agg(
            sort_array(collect_list(position)).cast("array<string>")
        ).first()[0]
        boundaries = sorted_positions[:: max(1, len(sorted_positions) // hot_keys.ways)]
        cuts = split(lit("|".join(boundaries)), r"\|") if boundaries else array()
        return cls(
            hot_keys,
            position,
            cuts.cast(f"array<{dict(rows.dtypes)[position]}>"),
            len(boundaries),
        )

    @property
    def key(self) -> tuple[str, ...]:
        return self.hot.key

    @property
    def placement(self) -> tuple[str, ...]:
        """The partitioning columns used by `placed_as_of`."""
        return (*self.key, SLICE_COLUMN) if self.hot else self.key

    def annotate(
        self,
        rows: DataFrame,
        then_by: Sequence[str] = (),
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        **window_fns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function. Keys must be non-null, and rows unique by key, position and `then_by`.

        With hot keys the result keeps a `_slice` column, null for the other keys, so that a subsequent call can reuse
        the partitioning. Only the rows of hot keys are materialized to scratch space.

        `reduce` is a per-key aggregation to apply first. For non-hot keys it shares the window's shuffle.
        """
        order_by = (self.position, *then_by)
        if not self.hot:
            return self._annotate_whole(
                reduce(rows.repartition(*self.key)) if reduce else rows,
                order_by,
                window_fns,
            )
        if SLICE_COLUMN in rows.columns and not reduce:
            unsliced_df = rows.filter(isnull(SLICE_COLUMN))
            sliced_df = rows.filter(isnotnull(SLICE_COLUMN))
        else:
            unsliced_df = rows.filter(~self.hot.is_hot())
            hot_df = rows.filter(self.hot.is_hot())
            if reduce:
                unsliced_df = reduce(unsliced_df.repartition(*self.key))
                hot_df = reduce(hot_df)
            # Spark knows the slice is always null in one union branch and never in the other, so splitting on it is free.
            unsliced_df = unsliced_df.withColumn(SLICE_COLUMN, lit(None).cast("int"))
            sliced_df = materialize(
                hot_df.withColumn(SLICE_COLUMN, self._first_slice())
            ).fillna(0, SLICE_COLUMN)
        return union_all(
            [
                self._annotate_whole(unsliced_df, order_by, window_fns),
                self._annotate_sliced(sliced_df, order_by, window_fns),
            ]
        )

    def _annotate_whole(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        window_fns: Mapping[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(*order_by)
        return rows.withColumns(
            {name: fn.over(fn.value, window) for name, fn in window_fns.items()}
        )

    def _annotate_sliced(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        window_fns: Mapping[str, SlicedWindowFunction],
    ) -> DataFrame:
        summary_df = rows.groupBy(*self.key, SLICE_COLUMN).agg(
            *(
                fn.summarize(fn.value, struct(*order_by)).alias(name)
                for name, fn in window_fns.items()
            )
        )
        key_window = Window.partitionBy(*self.key).orderBy(SLICE_COLUMN)
        cross_slice_values = struct(
            *(
                fn.over(col(name), key_window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        slice_window = Window.partitionBy(*self.key, SLICE_COLUMN).orderBy(*order_by)
        return (
            rows.withColumns(
                {
                    name: fn.over(fn.value, slice_window)
                    for name, fn in window_fns.items()
                }
            )
            .join(
                summary_df.select(
                    *self.key, SLICE_COLUMN, cross_slice_values.alias("_outside")
                ),
                [*self.key, SLICE_COLUMN],
                "left",
            )
            .withColumns(
                {
                    name: fn.combine(col(name), col("_outside")[name])
                    for name, fn in window_fns.items()
                }
            )
            .drop("_outside")
        )

    def as_of(self, rows: DataFrame, lookup_df: DataFrame, value_col: str) -> DataFrame:
        """As-of join: add `value_col` from the key's latest lookup record at or before each row's position, or null.

        `lookup_df` must have one row per key and position, with no nulls in those columns or in `value_col`. Both sides
        are sorted together once, which avoids the O(rows * lookup records) cost of a range join.
        """
        return self.placed_as_of(rows, lookup_df, value_col).drop(SLICE_COLUMN)

    def placed_as_of(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        value_col: str,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Run `as_of` with an optional partition count. Keeps the `placement` columns; a window over them needs no shuffle."""
        lookup_df = lookup_df.select(*self.key, self.position, value_col)
        if self.hot:
            rows = rows.withColumn(SLICE_COLUMN, self._first_slice()).withColumn(
                SLICE_COLUMN, self._scattered_slice(rows)
            )
            lookup_df = lookup_df.withColumn(SLICE_COLUMN, self._first_slice())
            lookup_df = union_all([lookup_df, self._carried_over(lookup_df, value_col)])
        window = (
            Window.partitionBy(*self.placement)
            .orderBy(self.position, "_asks")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        combined_df = union_all(
            [
                rows.withColumn("_asks", lit(True)),
                lookup_df.withColumn("_asks", lit(False)),
            ]
        )
        if num_partitions:
            combined_df = combined_df.repartition(num_partitions, *self.placement)
        filled_df = combined_df.withColumn(
            value_col, last(value_col, ignorenulls=True).over(window)
        )
        return filled_df.filter("_asks").drop("_asks")

    def _carried_over(self, lookup_df: DataFrame, value_col: str) -> DataFrame:
        """Return the record in effect at the start of each hot-key slice. It has no position, so it sorts first."""
        latest_per_slice_df = (
            lookup_df.filter(self.hot.is_hot() & (col(SLICE_COLUMN) < self.cut_count))
            .groupBy(*self.key, SLICE_COLUMN)
            .agg(max_by(value_col, self.position).alias(value_col))
        )
        end_slice = lead(SLICE_COLUMN, default=self.cut_count).over(
            Window.partitionBy(*self.key).orderBy(SLICE_COLUMN)
        )
        later_slices = explode(sequence(col(SLICE_COLUMN) + 1, col("_reach")))
        return latest_per_slice_df.withColumn("_reach", end_slice).select(
            *self.key, value_col, later_slices.alias(SLICE_COLUMN)
        )

    def _first_slice(self) -> Column:
        position = col(self.position)
        return when(
            self.hot.is_hot(), self._count_cuts(lambda boundary: boundary < position)
        ).otherwise(0)

    def _scattered_slice(self, rows: DataFrame) -> Column:
        """Salt rows across all slices their position spans, since a frequent position can repeat as a boundary.

        Rows with a null position match nothing, so they are salted across negative slices that hold no lookup records.
        """
        position = col(self.position)
        first_slice = col(SLICE_COLUMN)
        last_slice = self._count_cuts(lambda boundary: boundary <= position)
        return (
            when(~self.hot.is_hot(), first_slice)
            .when(position.isNull(), -1 - deterministic_salt(rows, lit(self.hot.ways)))
            .when(
                get(self.cuts, first_slice) == position,
                first_slice + deterministic_salt(rows, last_slice - first_slice + 1),
            )
            .otherwise(first_slice)
        )

    def _count_cuts(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading boundaries that satisfy `predicate`, using binary search."""

        def search_step(count: Column, stride: Column) -> Column:
            return when(
                predicate(get(self.cuts, count + stride - 1)), count + stride
            ).otherwise(count)

        strides = [2**bit for bit in range(self.cut_count.bit_length(), -1, -1)]
        return aggregate(lit(strides), lit(0), search_step)


def detect_changes(
    df: DataFrame, timeline: Timeline, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose `tracked_cols` differ from the previous row.

    `df` must have one row per key and position. Adds a `before` struct with the previous values, null for the first row.
    """
    values = struct(*tracked_cols)
    return timeline.annotate(df, before=lag_value(values)).filter(
        ~col("before").eqNullSafe(values)
    )


def build_validity_periods(
    df: DataFrame, timeline: Timeline, tracked_cols: Sequence[str], end: str
) -> DataFrame:
    """Run `detect_changes` and add the next change's position as column `end`, null for the current period."""
    return timeline.annotate(
        detect_changes(df, timeline, tracked_cols),
        **{end: lead_value(col(timeline.position))},
    )
