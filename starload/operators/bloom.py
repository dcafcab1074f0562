"""A Bloom filter stored as a small broadcast table, used to prefilter a large table before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, xxhash64

from starload.operators.skew import get_broadcast_threshold

BYTES_PER_WORD = 16
BITS_PER_VALUE = 4


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` whose `key` occurs in `keys_df`, plus some false positives.

    Matching is null-safe, and the key types must be the same on both sides. Each key in `keys_df` sets a few bits in
    one 64-bit word. The word count is capped by the broadcast threshold, so beyond about eight keys per word the
    false positive rate rises, but no match is lost.
    """
    return split_by_match(df, keys_df, key)[0]


def split_by_match(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `filter_possible_matches`) and non-matches, without shuffling it."""
    num_words = max(1, get_broadcast_threshold(df.sparkSession) // BYTES_PER_WORD)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(BITS_PER_VALUE)
    )
    exprs = {
        "_word": expr(f"pmod(shiftright(_hash, {6 * BITS_PER_VALUE}), {num_words})"),
        "_bits": expr(mask),
    }
    probe_df, build_df = (
        side.withColumn("_hash", xxhash64(*key)).withColumns(exprs)
        for side in (df, keys_df)
    )
    bloom_filter = build_df.groupBy("_word").agg(bit_or("_bits").alias("_filled"))
    joined = probe_df.join(broadcast(bloom_filter), "_word", "left")
    might_match = expr("(_bits & coalesce(_filled, 0L)) = _bits")
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
