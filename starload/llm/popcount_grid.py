"""Exact Hamming distance range join of 64-bit fingerprints using per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by 1, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming distance.

In this many dimensions, searching every cell within distance d of a point would take thousands of probes. However, d
bit flips affect at most d groups of coordinates. One grid is therefore built for each combination of d omitted groups,
and any two points within range share a cell in at least one grid. Within a cell, candidate pairs are pruned by the
Manhattan bound and then verified with the exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from starload.operators.frames import union_all
from starload.operators.skew import lookup_join
from starload.operators.union_find import union_components
from starload.sources.scratch import materialize

FINGERPRINT_BITS = 64
TYPICAL_CELL_SIZE = 64


@dataclass(frozen=True)
class PopcountGrid:
    """Grid index for Hamming range joins. Only `max_distance` affects the result; the other fields tune performance.

    Popcounts concentrate around their mean, so short segments prune best. Six groups give 20 grids with cell counts in
    the millions, enough for 400 million fingerprints. Beyond that, groups are added to keep cell sizes stable as the
    corpus grows. A cell with more than `cell_capacity` members, such as a large cluster of near-duplicates, is split
    recursively until every subcell fits.
    """

    max_distance: int = 3
    segment_bits: int = 2
    min_groups: int = 6
    cell_capacity: int = 1_024

    def __post_init__(self) -> None:
        if (
            FINGERPRINT_BITS % self.segment_bits
            or not self.max_distance
            < self.min_groups
            <= FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "segments must fill 64 bits, and make more groups than max_distance"
            )
        if self.cell_capacity < 2**self.max_distance:
            raise ValueError(
                "a cell must hold 2 ** max_distance fingerprints, as so many can all be within range"
            )

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges with the same connected components as the graph of all pairs within `max_distance`.

        The `fingerprint` values are expected to be distinct. Each cell emits at most one edge per member, so the
        output size is linear even when all members are within range of each other.
        """
        points = materialize(
            fingerprints.select(
                "fingerprint", _grid_point(self.segment_bits).alias("point")
            )
        )
        grid_masks = self._grids(self.group_count(points.count()))
        exploded_df = points.withColumn(
            "mask", explode(array(*(lit(mask).cast("bigint") for mask in grid_masks)))
        )
        members = exploded_df.select("fingerprint", _cell_hash(lit(0), "point"))

        link_cells = partial(
            _link_cells, segment_bits=self.segment_bits, max_distance=self.max_distance
        )
        edge_dfs = []
        while True:
            oversized_cells = materialize(self._crowded_cells(members))
            within_capacity_df = lookup_join(
                members, oversized_cells.select("cell"), ["cell"], "left_anti"
            )
            cells = (
                within_capacity_df.repartition("cell")
                .groupBy("cell")
                .agg(collect_list("fingerprint").alias("members"))
            )
            candidate_cells = cells.filter("size(members) > 1").select("members")
            edge_dfs.append(
                candidate_cells.mapInArrow(link_cells, "a bigint, b bigint")
            )
            if oversized_cells.isEmpty():
                return union_all(edge_dfs)
            split_df = lookup_join(
                members, oversized_cells, ["cell"], "inner"
            ).withColumn("mask", explode("masks"))
            members = materialize(
                split_df.select("fingerprint", _cell_hash("cell", "fingerprint"))
            )

    def group_count(self, num_fingerprints: int) -> int:
        """Return the fewest groups that keep the expected cell size of random fingerprints within `TYPICAL_CELL_SIZE`."""
        num_segments = FINGERPRINT_BITS // self.segment_bits
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        for num_groups in range(self.min_groups, 2 * self.min_groups):
            if (
                num_fingerprints
                * collision_prob
                ** (num_segments * (1 - self.max_distance / num_groups))
                <= TYPICAL_CELL_SIZE
            ):
                break
        return min(num_groups, num_segments)

    def _grids(self, num_groups: int) -> list[int]:
        """Return one bitmask per grid, selecting the coordinates that the grid uses."""
        bit_to_group = np.arange(FINGERPRINT_BITS) // self.segment_bits % num_groups
        included_bits = (
            ~np.isin(bit_to_group, omitted)
            for omitted in combinations(range(num_groups), self.max_distance)
        )
        return [
            np.packbits(bits, bitorder="little").view("<i8").item()
            for bits in included_bits
        ]

    def _crowded_cells(self, members: DataFrame) -> DataFrame:
        """Return (cell, masks) for each cell that exceeds `cell_capacity`.

        The bits that vary within the cell are assigned round-robin to `max_distance + 1` masks, so any two members
        within range match under at least one mask.
        """
        varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("size"), varying_mask.alias("varying")
        )
        varying_bits_sql = f"filter(transform(sequence(0, {FINGERPRINT_BITS - 1}), at -> shiftleft(1L, at)), bit -> (varying & bit) != 0)"
        num_masks = self.max_distance + 1
        masks = (
            expr(
                f"aggregate(filter({varying_bits_sql}, (bit, turn) -> turn % {num_masks} = {mask_index}), 0L, (mask, bit) -> mask | bit)"
            )
            for mask_index in range(num_masks)
        )
        return cell_stats.filter(col("size") > self.cell_capacity).select(
            "cell", array(*masks).alias("masks")
        )


def embed(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Return the fingerprints with each segment replaced by its unary-encoded popcount.

    With this encoding, a bitmask selects coordinates and the number of differing bits between two points equals their
    Manhattan distance.
    """
    unsigned = fingerprints.view(np.uint64)
    one = np.uint64(1)
    points = np.zeros_like(unsigned)
    for shift in range(0, FINGERPRINT_BITS, segment_bits):
        popcount = np.bitwise_count(unsigned >> shift & (1 << segment_bits) - 1)
        points |= ((one << popcount) - one) << shift
    return points


def _grid_point(segment_bits: int) -> Column:
    def embed_batch(fingerprints: pa.Array) -> pa.Array:
        return pa.array(embed(fingerprints.to_numpy(), segment_bits).view(np.int64))

    return arrow_udf(embed_batch, "bigint")("fingerprint")


def _cell_hash(parent_cell: Column | str, value_column: str) -> Column:
    """Hash the masked value into a cell ID. Collisions are harmless, as colliding cells are just searched together."""
    return xxhash64(
        parent_cell, "mask", col(value_column).bitwiseAND(col("mask"))
    ).alias("cell")


def _link_cells(
    batches: Iterator[pa.RecordBatch], segment_bits: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each cell and yield an edge from each non-root member to its component's root.

    Pairs are compared at increasing index offsets, vectorized across all cells in a batch.
    """
    for batch in batches:
        fingerprints = batch[0].flatten().to_numpy()
        cell_ids = pc.list_parent_indices(batch[0]).to_numpy()
        points = embed(fingerprints, segment_bits)
        unsigned = fingerprints.view(np.uint64)
        remaining_in_cell = (
            np.searchsorted(cell_ids, cell_ids, side="right")
            - np.arange(len(cell_ids))
            - 1
        )
        left = np.arange(len(cell_ids))
        roots = np.arange(len(cell_ids))
        for offset in range(1, remaining_in_cell.max(initial=0) + 1):
            left = left[remaining_in_cell[left] >= offset]
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(unsigned[candidates] ^ unsigned[candidates + offset])
                <= max_distance
            ]
            roots = union_components(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(cell_ids)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )
