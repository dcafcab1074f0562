"""Assign blocks from multiple sources to shards as a global shuffle would, sampling each shard separately."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FEISTEL_PASSES = 4


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return (shard, source_no, block) for blocks 0 to quota - 1 of each source. Shard sizes differ by at most one."""
    totals = np.array(quotas, np.int64)

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch[0].to_pylist()):
            offsets, counts = compute_shard_ranges(totals, num_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(totals), dtype=np.int32), counts)
            positions = (
                np.arange(len(source_ids))
                + (offsets - np.cumsum(counts) + counts)[source_ids]
            )
            blocks = permute(
                positions,
                totals[source_ids],
                keys=source_ids.astype(np.int64) + (seed << 32),
            )
            yield pa.record_batch(
                {
                    "shard": np.full_like(source_ids, shard),
                    "source_no": source_ids,
                    "block": blocks,
                }
            )

    return spark.range(num_shards).mapInArrow(
        generate_assignments, "shard int, source_no int, block bigint"
    )


def compute_shard_ranges(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source (offsets, counts): the number of blocks assigned to earlier shards and to this shard."""
    total = int(quotas.sum())
    low = 0
    high = num_shards
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = middle * total // num_shards - low * total // num_shards
        left_counts = sample_hypergeometric(
            counts, left_capacity, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            counts = counts - left_counts
            offsets = offsets + left_counts
    return offsets, counts


def sample_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `size` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. Bernoulli sampling gives a uniform sample of approximately the
    right size at any scale, and randomly removing or adding items to reach the exact size keeps it uniform.
    """
    sampled_counts = rng.binomial(counts, size / max(1, counts.sum()))
    surplus = int(sampled_counts.sum()) - size
    pool = sampled_counts if surplus > 0 else counts - sampled_counts
    categories_to_adjust = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(surplus), replace=False),
        side="right",
    )
    return sampled_counts - np.sign(surplus) * np.bincount(
        categories_to_adjust, minlength=len(counts)
    )


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed permutation of [0, size), without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking: out-of-range results are permuted again.
    """
    result, sizes, keys = (array.astype(np.uint64) for array in (values, sizes, keys))
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        key = _splitmix64(keys[pending])
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(FEISTEL_PASSES):
            left, right = (
                right,
                left ^ _splitmix64(key + right * FEISTEL_PASSES + round_index) & mask,
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
