"""Exact string similarity self-join using edit distance and blocking keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from starload.operators.skew import salted_join, tiled_join
from starload.sources.scratch import materialize

# For blocks up to this size, pairwise comparison is cheaper than generating deletion variants.
SMALL_BLOCK_SIZE = 16


def find_similar_texts(
    df: DataFrame,
    block_key: Sequence[str],
    text_col: str,
    max_edits: int,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return (`block_key`, text_a, text_b, distance) for strings a < b in the same block within `max_edits` edits.

    Uses the symmetric delete algorithm: matching strings become equal after deleting at most `max_edits` characters
    from each. Large blocks are joined on these deletion variants, so the cost scales with the number of matches rather
    than quadratically with block size.
    """
    texts = materialize(df.select(*block_key, col(text_col).alias("text")).distinct())
    with_block_sizes = salted_join(
        texts, texts.groupBy(*block_key).count().filter("count > 1"), block_key, "inner"
    )

    # Strings in a small block all use the empty variant as their join key, so every pair is compared.
    initial_variant = when(col("count") > small_block_size, col("text")).otherwise("")
    variants = with_block_sizes.withColumns({"rest": initial_variant, "at": lit(1)})
    for _ in range(max_edits):
        # Delete from left to right; the position past the end of the string is a no-op.
        positions = sequence(col("at"), length("rest") + 1)
        variants = variants.withColumn("at", explode(positions)).withColumn(
            "rest", overlay("rest", lit(""), "at", 1)
        )
    # Deduplicate, since repeated characters produce the same variant multiple times.
    variants = materialize(
        variants.select(*block_key, "text", xxhash64("rest").alias("rest")).distinct()
    )

    left = variants.withColumnRenamed("text", "text_a")
    right = variants.withColumnRenamed("text", "text_b")
    candidates = (
        tiled_join(left, right, [*block_key, "rest"])
        .filter("text_a < text_b")
        .drop("rest")
        .distinct()
    )
    return candidates.withColumn(
        "distance", levenshtein("text_a", "text_b", max_edits)
    ).filter("distance >= 0")
