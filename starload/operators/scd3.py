"""SCD Type 3 dimensions: one row per key, with the previous value of one attribute stored alongside it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, when

from starload.functions.columns import none_null
from starload.functions.dates import timestamp_literal
from starload.functions.hashing import change_hash
from starload.operators.dedup import max_per_key

TIME_COLUMN = "created_time"


@dataclass(frozen=True)
class Scd3:
    """A dimension that stores the previous value of the `tracked` column in the `remembered` column.

    Its schema is that of its feed, whose rows are timestamped by `created_time`, plus `update_time` and `hash_key`.
    """

    key: tuple[str, ...]
    tracked: str
    remembered: str

    def merge(
        self, target: DataFrame, batch: DataFrame, load_time: date | datetime
    ) -> DataFrame:
        """Merge `batch` into `target` and return the result.

        An update applies only if its tracked value is non-null and it is newer than the target row, so stale and
        replayed updates are ignored. All attributes come from the latest update. Each side is reduced to one row per
        key before the join.
        """
        attribute_cols = [
            name
            for name in target.columns
            if name not in (*self.key, "update_time", "hash_key")
        ]
        order_cols = list(dict.fromkeys([TIME_COLUMN, self.tracked, *attribute_cols]))
        updates = batch.filter(none_null([*self.key, self.tracked, TIME_COLUMN]))
        keyed_df = target.filter(none_null(self.key))
        old_df = keyed_df.groupBy(*self.key).agg(
            F.max(struct(*order_cols, "update_time")).alias("old")
        )
        update_struct = struct(
            *order_cols, timestamp_literal(load_time).alias("update_time")
        )
        new_df = updates.groupBy(*self.key).agg(F.max(update_struct).alias("new"))

        joined_df = new_df.join(
            self._last_other_value(updates), list(self.key), "left"
        ).join(old_df, list(self.key), "full")
        new_row = col("new").withField(self.remembered, self._value_to_remember())
        merged_df = joined_df.select(
            *self.key,
            when(_is_newer_than_stored("new"), new_row)
            .otherwise(col("old"))
            .alias("row"),
        )
        hashed_df = merged_df.select(*self.key, "row.*").withColumn(
            "hash_key", change_hash(*self.key, self.tracked)
        )
        return hashed_df.select(*target.columns)

    def _last_other_value(self, updates: DataFrame) -> DataFrame:
        """Return each key's latest update whose value differs from the final one, as (time, value) struct `other`."""
        deduped_df = max_per_key(updates, [*self.key, TIME_COLUMN], [self.tracked])
        latest_per_value = max_per_key(
            deduped_df, [*self.key, self.tracked], [TIME_COLUMN]
        )
        # Spark also applies the rank filter before the shuffle, so each task shuffles at most two rows per key.
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(TIME_COLUMN))
        )
        previous_df = latest_per_value.withColumn("_recency", recency_rank).filter(
            "_recency = 2"
        )
        return previous_df.select(
            *self.key, struct(TIME_COLUMN, self.tracked).alias("other")
        )

    def _value_to_remember(self) -> Column:
        old, new = col("old"), col("new")
        return (
            when(_is_newer_than_stored("other"), col("other")[self.tracked])
            .when(old.isNull(), new[self.remembered])
            .when(old[self.tracked].eqNullSafe(new[self.tracked]), old[self.remembered])
            .otherwise(old[self.tracked])
        )


def _is_newer_than_stored(update_col: str) -> Column:
    stored_time = col("old")[TIME_COLUMN]
    return col(update_col).isNotNull() & (
        stored_time.isNull() | (col(update_col)[TIME_COLUMN] > stored_time)
    )
