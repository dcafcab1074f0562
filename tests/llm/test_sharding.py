"""Tests that shards are contiguous Hilbert curve ranges, have balanced row counts and support pruning on read."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct

from starload.llm import queries
from starload.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    read_shards,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    table,
)
from tests.support import collect_multiset


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1 and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_skewed_grid_yields_square_shards_that_can_be_pruned(spark, tmp_path):
    grid = spark.range(256).selectExpr(
        "id AS doc_id", "pow(3, id DIV 16) AS x", "char(97 + id % 16) AS y"
    )
    shards_dir = str(tmp_path / "shards")
    write_shards(
        assign_hilbert_shards(grid, ["x", "y"], 16, bits=4), shards_dir, ["x", "y"]
    )
    side_lengths = (
        read_shards(spark, shards_dir, {})
        .groupBy("shard")
        .agg(count_distinct("x"), count_distinct("y"))
    )
    assert collect_multiset(side_lengths.drop("shard")) == Counter({(4, 4): 16})

    bounds = {"x": (1, 27), "y": ("e", "j")}
    matched_rows = collect_multiset(
        read_shards(spark, shards_dir, bounds), "doc_id", "shard"
    )
    assert {doc_id for doc_id, _ in matched_rows} == {
        16 * x + y for x in range(4) for y in range(4, 10)
    }
    matched_partitions = {f"shard={shard}" for _, shard in matched_rows}
    # Corrupt the other shards to verify that they are never opened.
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        if file.parent.name not in matched_partitions:
            file.write_text("unreadable")
    assert (
        len(matched_partitions) == 2
        and collect_multiset(read_shards(spark, shards_dir, bounds), "doc_id", "shard")
        == matched_rows
    )


def test_sample_documents_are_sharded_evenly_without_data_loss(spark, medium_dir):
    rows = queries.shard_assignments(spark, medium_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize("copies", [0, 100])
def test_handles_edge_cases_and_duplicates_spanning_shards(spark, copies):
    docs = table(
        spark, [*make_edge_case_documents(), *[make_document(1, "the same")] * copies]
    )
    sharded = assign_hilbert_shards(docs, ["source", "n_chars"], 20)
    passthrough_cols = [
        name for name in DOCUMENTS_SCHEMA.names if name not in ("shard", "slot")
    ]
    assert sharded.columns == DOCUMENTS_SCHEMA.names and collect_multiset(
        sharded, *passthrough_cols
    ) == collect_multiset(docs, *passthrough_cols)
    assert_shards_balanced_and_contiguous(sharded.select("shard", "slot").collect(), 20)


def test_shard_assignments_are_independent_of_partitioning(spark, configure):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "CAST(NULL AS string) AS unknown"
    )
    expected = collect_multiset(assign_hilbert_shards(docs, ["unknown"], 3))
    configure("spark.sql.shuffle.partitions", 7)
    assert (
        collect_multiset(assign_hilbert_shards(docs.repartition(5), ["unknown"], 3))
        == expected
    )
