"""Tests that SimHash fingerprints and their connected components match a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from starload.llm import queries
from starload.llm.popcount_grid import PopcountGrid, embed
from starload.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from starload.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)


def compute_reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    unsigned = {key: value % 2**64 for key, value in fingerprints.items()}
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (unsigned[a] ^ unsigned[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("segment_bits", [1, 2, 4, 16])
def test_embedding_hamming_distance_equals_popcount_manhattan_distance(segment_bits):
    a, b = np.random.default_rng(0).integers(0, 2**64, (2, 500), np.uint64)
    popcounts = [
        np.unpackbits(values.view(np.uint8)).reshape(500, -1, segment_bits).sum(2, int)
        for values in (a, b)
    ]
    manhattan = np.abs(popcounts[0] - popcounts[1]).sum(axis=1)
    assert (
        np.bitwise_count(embed(a, segment_bits) ^ embed(b, segment_bits)) == manhattan
    ).all()
    assert (manhattan <= np.bitwise_count(a ^ b)).all()


@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(),
        PopcountGrid(cell_capacity=16),
        PopcountGrid(max_distance=5, segment_bits=8, min_groups=7),
    ],
    ids=["usual", "crowded cells", "other shape"],
)
def test_grid_components_match_brute_force(spark, grid):
    rng = random.Random(5)

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        values.append(
            flip_random_bits(
                rng.choice(values),
                range(64),
                grid.max_distance + rng.choice([-1, 0, 0, 1]),
            )
        )
    variable_bits = rng.sample(range(64), 24)
    values += [
        flip_random_bits(values[2], variable_bits, rng.randint(2, 7))
        for _ in range(400)
    ]
    fingerprints = {
        signed: signed for signed in (value - (value >> 63 << 64) for value in values)
    }

    edges = grid.spanning_links(
        create_literal_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        )
    ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, find_near_duplicate_pairs(fingerprints, grid.max_distance)
    )


def test_grid_group_count_grows_with_corpus_size():
    assert [PopcountGrid().group_count(10**power) for power in (3, 8, 9, 10, 11)] == [
        6,
        6,
        7,
        8,
        10,
    ]


def test_sample_fingerprints_and_components_match_brute_force(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"]) for row in docs
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        ).items()
    ]
    assert sorted(queries.simhash_components(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_cases_and_large_duplicate_group(spark, either_join):
    rows = [
        *make_edge_case_documents(),
        *make_documents(["One", "one Two", "a b c d", *[generate_text("copied")] * 60]),
    ]
    groups = find_near_duplicate_groups(table(spark, rows)).collect()
    expected = Counter(
        (row["doc_id"], compute_reference_simhash(row["text"])) for row in rows
    )
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in groups) == expected
    sizes = {(row.component_id, row.component_size) for row in groups}
    assert sizes == {
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 60),
        (900, 4),
        (903, 1),
        (904, 2),
        (906, 2),
        (907, 1),
        (None, 1),
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    near_duplicate = make_document(999, f"Well, {generate_text('long', 5_000)}")
    deduplicated = drop_near_duplicates(
        table(spark, [*make_edge_case_documents(5_000), near_duplicate])
    )
    assert deduplicated.columns == DOCUMENTS_SCHEMA.names
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [900, 903, 904, 906, 907, None]
    )
