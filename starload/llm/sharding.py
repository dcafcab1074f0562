"""Shard rows along a Hilbert curve over multiple metadata columns.

Sorting by one column enables data skipping on that column only. A contiguous range of a Hilbert curve has a small
bounding box in every dimension, so a filter on any of them can skip most shards.

Planning reads only the metadata columns. The full rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from starload.llm.ordering import compute_quantile_boundaries
from starload.sources.scratch import materialize

POSITION_BITS = 63
MAX_CURVE_BITS = 40
RANGES_PER_TASK = 16
BOUNDS_DIR = "_bounds"


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    bits: int = 8,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a `shard` and a zero-based `slot` within it. Shard row counts differ by at most one.

    Each dimension is quantised to `bits` bits using exact quantiles, with nulls first. Rows in the same grid cell are
    ordered by a hash of their id, so even a skewed cell can be split across tasks and shards. Rows with identical
    dimensions and id get consecutive ranks in arbitrary order. Existing shard and slot columns are overwritten; all
    other columns, including text, pass through unchanged. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1 or not 0 < len(dimensions) * bits <= MAX_CURVE_BITS:
        raise ValueError(
            f"there must be a shard, and between 1 and {MAX_CURVE_BITS} bits over all dimensions"
        )
    dimension_columns = [col(name).alias(f"d{i}") for i, name in enumerate(dimensions)]
    packed_df = docs.select(
        struct("*").alias("row"), xxhash64(id_column).alias("tie"), *dimension_columns
    )
    metadata_df = materialize(packed_df.drop("row"))
    input_columns = metadata_df.columns
    row_count = max(1, metadata_df.count())
    quantiles = [
        compute_quantile_boundaries(metadata_df, col(name), row_count, 1 << bits)[
            "value"
        ]
        for name in input_columns[1:]
    ]

    # Precomputed rank offsets let each curve range be sorted independently. Many ranges per task reduce row size skew.
    range_count = RANGES_PER_TASK * max(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    full_range = pa.table({"value": [0], "before": [0]})
    ranges = compute_quantile_boundaries(
        metadata_df,
        _locate_on_curve(input_columns, quantiles, bits, full_range)["position"],
        row_count,
        range_count,
    )
    positioned_df = packed_df.select(
        "row",
        "tie",
        _locate_on_curve(input_columns, quantiles, bits, ranges).alias("at"),
    ).select("row", "tie", "at.*")
    range_window = Window.partitionBy("first_rank").orderBy("position", "tie")
    ranked_df = positioned_df.select(
        "row", (col("first_rank") + row_number().over(range_window) - 1).alias("rank")
    )

    sharded_df = ranked_df.withColumn(
        "shard", expr(f"rank * {num_shards} DIV {row_count}")
    )
    slot = expr(f"rank - (shard * {row_count} + {num_shards - 1}) DIV {num_shards}")
    output_row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write a new Parquet dataset partitioned by shard, along with per-shard min/max statistics for `dimensions`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    bounds = [
        struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in dimensions
    ]
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    schema_column = lit(None).cast(sharded_df.schema).alias("_row")
    written_df.groupBy("shard").agg(*bounds).select("*", schema_column).write.parquet(
        f"{path}/{BOUNDS_DIR}/shards"
    )


def read_shards(
    spark: SparkSession, path: str, range_filters: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows matching the inclusive `range_filters`, pruning shards by their min/max statistics."""
    bounds_df = spark.read.parquet(f"{path}/{BOUNDS_DIR}/shards")
    df = spark.read.schema(bounds_df.schema["_row"].dataType).parquet(path)
    for name, (low, high) in range_filters.items():
        bounds_df = bounds_df.filter(
            (col(name)["least"] <= high) & (col(name)["greatest"] >= low)
        )
        df = df.filter(col(name).between(low, high))
    return df.filter(
        col("shard").isin([shard for (shard,) in bounds_df.select("shard").collect()])
    )


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one coordinate array per dimension (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_bit_set, lower_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _locate_on_curve(
    input_columns: Sequence[str],
    quantiles: Sequence[pa.ChunkedArray],
    bits: int,
    ranges: pa.Table,
) -> Column:
    """Return a struct of `position` (Hilbert index followed by tie-breaker bits) and its range's `first_rank`."""
    tie_bits = POSITION_BITS - len(quantiles) * bits
    range_starts = ranges["value"].to_numpy()
    first_ranks = ranges["before"].to_numpy()

    def compute_positions(batch: pa.Array) -> pa.Array:
        tie_breaker, *columns = batch.flatten()
        index = hilbert_index(
            [
                _quantise(column, boundaries, bits)
                for column, boundaries in zip(columns, quantiles)
            ],
            bits,
        )
        positions = index << tie_bits | tie_breaker.to_numpy() & (1 << tie_bits) - 1
        range_indices = np.searchsorted(range_starts, positions, side="right") - 1
        return pa.StructArray.from_arrays(
            [positions, first_ranks[range_indices]], ["position", "first_rank"]
        )

    return arrow_udf(compute_positions, "struct<position: bigint, first_rank: bigint>")(
        struct(*input_columns)
    )


def _quantise(values: pa.Array, boundaries: pa.ChunkedArray, bits: int) -> np.ndarray:
    """Map values to quantile buckets, scaled to the full axis so that low-cardinality dimensions get equal weight."""
    encoded = values.dictionary_encode()
    insertion_points = np.searchsorted(
        boundaries.drop_null().to_numpy(),
        encoded.dictionary.to_numpy(zero_copy_only=False),
        "right",
    )
    buckets = (
        pa.array(insertion_points + boundaries.null_count - 1)
        .take(encoded.indices)
        .fill_null(0)
        .to_numpy()
    )
    return (buckets << bits) // len(boundaries)
