"""Explode word arrays into sliding n-grams, using only built-in functions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)


def with_ngram_hashes(df: DataFrame, widths: Collection[int]) -> DataFrame:
    """Return one row per `position` in `words` and per `width`, with the `gram_hash` of the n-gram starting there.

    An n-gram that runs past the end has a null hash. An empty array yields position 0, so no row is dropped.
    Generated code reads the array in place; drop it before a shuffle, which would copy it for every row.
    """
    last_position = greatest(size("words") - 1, lit(0))
    exploded = df.withColumn("position", explode(sequence(lit(0), last_position)))
    exploded = exploded.withColumn("width", explode(lit(sorted(widths))))
    words = [
        when(col("width") > offset, get("words", col("position") + offset))
        for offset in range(max(widths))
    ]
    is_complete = col("position") + col("width") <= size("words")
    return exploded.withColumn("gram_hash", when(is_complete, xxhash64(*words)))


def ngram_text() -> Column:
    """Return the n-gram for a row's `gram_hash` as space-separated words."""
    return array_join(F.slice("words", col("position") + 1, col("width")), " ")
