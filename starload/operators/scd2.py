"""SCD Type 2 dimensions: one row per version of a key, valid from its start (inclusive) to its end (exclusive)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from starload.functions.columns import any_of, none_null
from starload.functions.dates import timestamp_literal
from starload.functions.hashing import change_hash
from starload.functions.measures import total
from starload.operators.bloom import split_by_match
from starload.operators.dedup import max_per_key
from starload.operators.frames import union_all
from starload.operators.skew import salted_join, compute_task_count
from starload.operators.timeline import (
    Timeline,
    lead_value,
    min_value,
    build_validity_periods,
    lag_value,
)

START_COLUMN = "effective_start_date"
END = "effective_end_date"
ACTIVE_COLUMN = "is_active"
CREATED_COLUMN = "created_time"


@dataclass(frozen=True)
class Scd2:
    """A dimension in which a change to any `tracked` column creates a new version of `key`.

    Target rows also have effective start and end dates, `is_active`, `created_time` (time of the key's first record),
    `update_time` (when the version was loaded) and `hash_key`. Batch rows take effect at their `created_time`. Changes
    are detected by null-safe comparison of the tracked values themselves.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]

    def merge(
        self, target: DataFrame, batch: DataFrame, load_time: date | datetime
    ) -> DataFrame:
        """Merge `batch` into `target`, adding an `outcome` column that records the effect on each row.

        Each key's existing versions and batch rows are ordered together, so late-arriving records are inserted into
        history. An existing version takes precedence when start dates tie, and a batch row that matches its
        predecessor creates no version. Target rows with a null start or a key absent from the batch pass through.

        Outcomes for existing rows: 'history' (already closed), 'untouched' (active and passed through), 'unchanged'
        (still active), 'expired' and 'reopened'. Outcomes for inserted rows: 'new_version' and 'new_key'.
        """
        updates = self.dated(batch).withColumn(
            "update_time", timestamp_literal(load_time)
        )
        start_dates = union_all(
            df.select(*self.key, START_COLUMN) for df in (target, updates)
        )
        timeline = Timeline.of(start_dates, self.key, START_COLUMN)
        batch_keys = (
            updates.select(*self.key).distinct().withColumn("_touched", lit(True))
        )
        candidates, *unmatched_dfs = self._thinned(target, updates)
        flagged_df = timeline.hot.join(candidates, batch_keys)
        # Spark cannot push this predicate below the join, so both branches reuse one scan and shuffle of the
        # candidates, unless hot keys cause `_splice` to run as a separate job.
        is_affected = coalesce(
            col("_touched") & col(START_COLUMN).isNotNull(), lit(False)
        )

        unaffected_df = union_all(
            [flagged_df.filter(~is_affected), *unmatched_dfs]
        ).withColumn(
            "outcome", when(col(ACTIVE_COLUMN) == 1, "untouched").otherwise("history")
        )
        merged_df = union_all(
            [
                unaffected_df,
                self._splice(
                    flagged_df.filter(is_affected).drop("_touched"), updates, timeline
                ),
            ]
        )
        hashed_df = merged_df.withColumn(
            "hash_key", coalesce("hash_key", self._fingerprint())
        )
        return hashed_df.select(*target.columns, "outcome")

    def versions(self, records: DataFrame) -> DataFrame:
        """Build a contiguous version history with change hashes from `records`, whose key and start must be non-null.

        Records with the same key and start are deduplicated by keeping the highest values, and unchanged records create
        no version. End dates, active flags and hashes are recomputed; all other columns are preserved.
        """
        retained_cols = [
            name
            for name in records.columns
            if name not in (END, ACTIVE_COLUMN, "hash_key")
        ]
        deduped_df = max_per_key(
            records, [*self.key, START_COLUMN], [*self.tracked, *retained_cols]
        )
        history = build_validity_periods(
            deduped_df, Timeline.of(records, self.key, START_COLUMN), self.tracked, END
        )
        return history.select(
            *retained_cols,
            END,
            _active_flag().alias(ACTIVE_COLUMN),
            self._fingerprint().alias("hash_key"),
        )

    def current(self, target: DataFrame) -> DataFrame:
        """Return the latest active version per key. An invalid history may have several; `active_rows` counts them."""
        active_df = target.filter(none_null(self.key) & (col(ACTIVE_COLUMN) == 1))
        return max_per_key(
            active_df, self.key, [START_COLUMN, *self.tracked], active_rows=F.count("*")
        )

    def change_plan(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the batch's effect on each key's active version (`action`) and its expiry time (`expires_at`)."""
        tracked_values = struct(*self.tracked)
        is_current = (col(ACTIVE_COLUMN) == 1) & col(START_COLUMN).isNotNull()
        target_summary = (
            target.filter(none_null(self.key))
            .groupBy(*self.key)
            .agg(
                F.max(
                    when(
                        is_current, struct(START_COLUMN, tracked_values.alias("values"))
                    )
                ).alias("active"),
                count_if((col(ACTIVE_COLUMN) == 0) & col(END).isNotNull()).alias(
                    "history_rows"
                ),
            )
        )
        is_changed = tracked_values != col("active.values")
        batch_summary = (
            salted_join(self.dated(batch), target_summary, self.key)
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("feed_rows"),
                bool_or(is_changed).alias("differs"),
                F.min(
                    when(
                        is_changed & (col(START_COLUMN) > col("active")[START_COLUMN]),
                        col(START_COLUMN),
                    )
                ).alias("expires_at"),
            )
        )
        action = (
            when(col("feed_rows").isNull(), "untouched")
            .when(col("history_rows").isNull(), "new")
            .when(col("active").isNull(), "reopened")
            .when(col("expires_at").isNotNull(), "changed")
            .when(col("differs"), "backfill")
            .otherwise("unchanged")
        )
        plan = target_summary.join(batch_summary, list(self.key), "full")
        count_cols = ["feed_rows", "history_rows"]
        return plan.select(
            *self.key, action.alias("action"), "expires_at", *count_cols
        ).fillna(0, count_cols)

    def damage(self, target: DataFrame) -> DataFrame:
        """Return error counts for keys whose history is not a contiguous sequence ending in one active version."""
        start = col(START_COLUMN)
        end = col(END)
        active_flag = col(ACTIVE_COLUMN)
        keyed_df = target.filter(none_null(self.key))
        periods = (
            keyed_df.groupBy(*self.key, START_COLUMN, END)
            .agg(
                F.count("*").alias("copies"),
                count_if(active_flag == 1).alias("active"),
                count_if(~active_flag.eqNullSafe(_active_flag())).alias("misflagged"),
            )
            .withColumn("open", end.isNull())
        )
        timeline = Timeline.of(keyed_df, self.key, START_COLUMN)
        periods = timeline.annotate(
            periods, then_by=["open", END], before=lag_value(struct(START_COLUMN, END))
        )

        row_count = col("copies")

        def count_adjacent_errors(is_invalid_end: Callable[[Column], Column]) -> Column:
            """Count consecutive row pairs with non-null starts where the earlier row has an invalid end.

            Duplicate rows of the same period count as consecutive.
            """
            cross_period_errors = count_if(
                col("before")[START_COLUMN].isNotNull()
                & is_invalid_end(col("before")[END])
            )
            return cross_period_errors + total(
                when(start.isNotNull() & is_invalid_end(end), row_count - 1)
            )

        error_counts = {
            "undated_rows": total(when(start.isNull(), row_count)),
            "flag_errors": total("misflagged"),
            "empty_rows": total(when(end <= start, row_count)),
            "overlap_count": count_adjacent_errors(
                lambda prev_end: prev_end.isNull() | (prev_end > start)
            ),
            "gap_count": count_adjacent_errors(lambda prev_end: prev_end < start),
        }
        report = periods.groupBy(*self.key).agg(
            total(row_count).alias("versions"),
            total("active").alias("active_rows"),
            *(count.alias(name) for name, count in error_counts.items()),
        )
        return report.filter(
            (col("active_rows") != 1) | any_of(col(name) > 0 for name in error_counts)
        )

    def dated(self, batch: DataFrame) -> DataFrame:
        """Return batch rows with a non-null key and `created_time`, using that time as the effective start."""
        valid_df = batch.filter(none_null([*self.key, CREATED_COLUMN]))
        return valid_df.select(
            *self.key,
            *self.tracked,
            CREATED_COLUMN,
            col(CREATED_COLUMN).alias(START_COLUMN),
        )

    def _fingerprint(self) -> Column:
        return change_hash(*self.key, *self.tracked)

    def _thinned(self, target: DataFrame, updates: DataFrame) -> tuple[DataFrame, ...]:
        """Return the target rows that may match `updates`, followed by any that were pruned.

        Pruning takes a second scan, so it is only worthwhile for large dimensions.
        """
        key_types_match = (
            target.select(*self.key).dtypes == updates.select(*self.key).dtypes
        )
        return (
            split_by_match(target, updates, self.key)
            if key_types_match and compute_task_count(target)
            else (target,)
        )

    def _splice(
        self, target: DataFrame, updates: DataFrame, timeline: Timeline
    ) -> DataFrame:
        candidates = union_all(
            [
                target.withColumn("_stored", lit(True)),
                updates.withColumn("_stored", lit(False)),
            ]
        )
        order_cols = [
            "_stored",
            *self.tracked,
            "update_time",
            ACTIVE_COLUMN,
            *target.columns,
        ]
        tracked_values = struct(*self.tracked)
        is_existing = col("_stored")
        deduped_df = timeline.annotate(
            candidates,
            reduce=lambda df: max_per_key(
                df,
                [*self.key, START_COLUMN],
                order_cols,
                _earliest=F.min(CREATED_COLUMN),
            ),
            _before=lag_value(tracked_values),
            _new_key=min_value(~is_existing),
            **{CREATED_COLUMN: min_value(col("_earliest"))},
        )
        versions = deduped_df.filter(
            is_existing | ~col("_before").eqNullSafe(tracked_values)
        )
        was_active = col(ACTIVE_COLUMN) == 1
        is_open = col(END).isNull()
        outcome = (
            when(col("_new_key"), "new_key")
            .when(~is_existing, "new_version")
            .when(was_active, when(is_open, "unchanged").otherwise("expired"))
            .otherwise(when(is_open, "reopened").otherwise("history"))
        )
        history = timeline.annotate(versions, **{END: lead_value(col(START_COLUMN))})
        return history.withColumns({"outcome": outcome, ACTIVE_COLUMN: _active_flag()})


def _active_flag() -> Column:
    return col(END).isNull().cast("int")
