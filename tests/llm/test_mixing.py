"""Tests that mixing meets word-count targets exactly and the splitting tree assigns blocks like a random shuffle."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.mixing import MixSettings, compute_capped_targets, mix_sources
from starload.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    permute,
    compute_shard_ranges,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
)

SMALL_BLOCK_SETTINGS = MixSettings(block_words=16, min_shards=5)


def compute_reference_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            3 * size if i in capped else remaining_budget * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            source
            for source, target in enumerate(targets)
            if target > 3 * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def test_redistributes_excess_until_no_target_exceeds_cap():
    rng = np.random.default_rng(0)
    for _ in range(200):
        sizes = rng.choice([0, 1, 7, 40, 1_000], 6).tolist()
        weights = [5, 2, 1] * 2
        assert compute_capped_targets(sizes, weights, MixSettings()) == pytest.approx(
            compute_reference_allocation(sizes, weights)
        )


def test_shard_allocation_follows_hypergeometric_distribution():
    frequencies = Counter(
        compute_shard_ranges(np.array([4, 8]), 3, 2, seed)[1][0]
        for seed in range(3_000)
    )
    for count in range(5):
        assert frequencies[count] / 3_000 == pytest.approx(
            comb(4, count) * comb(8, 4 - count) / comb(12, 4), abs=0.025
        )


def test_sample_size_is_exact_for_100_billion_blocks():
    counts = np.array([7, 2, 0, 1]) * 10**10
    sampled_counts = sample_hypergeometric(counts, 5 * 10**10, np.random.default_rng(0))
    assert sampled_counts.sum() == 5 * 10**10 and sampled_counts == pytest.approx(
        counts / 2, rel=1e-3
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_blocks_are_permuted(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key)).tolist()
        for key in (0, 1)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_assigns_each_block_once_to_balanced_shards(spark):
    assignments = assign_blocks_to_shards(spark, [500, 0, 37, 1], 7, seed=3).collect()
    expected = [
        (source, block)
        for source, quota in enumerate([500, 0, 37, 1])
        for block in range(quota)
    ]
    assert sorted(row[1:] for row in assignments) == expected
    assert set(Counter(row.shard for row in assignments).values()) == {76, 77}


def test_sample_data_matches_reference_allocation(spark, medium_dir):
    usage_pdf = queries.source_mix(spark, medium_dir).toPandas()
    sources_pdf = usage_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert len(usage_pdf) == 1_000 and (usage_pdf.taken <= 3 * usage_pdf["size"]).all()
    assert list(sources_pdf.target) == pytest.approx(
        compute_reference_allocation(list(sources_pdf["size"]), ([5, 2, 1] * 7)[:20])
    )
    assert (sources_pdf.source_size == sources_pdf["size"]).all() and (
        (sources_pdf.taken - sources_pdf.target).abs() <= 0.5
    ).all()


def test_mix_meets_targets_and_is_independent_of_partitioning(spark):
    rows = [
        make_document(n, f" {generate_text(n, 5 + n % 11)}\n", source="abbccc"[n % 6])
        for n in range(120)
    ]
    mixes = [
        mix_sources(
            table(spark, input_rows, partitions=num_partitions),
            {"a": 2, "b": 3},
            SMALL_BLOCK_SETTINGS,
        )
        .documents("shard", "position")
        .collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 4))
    ]
    assert sorted(mixes[0]) == sorted(mixes[1])
    words_by_source = Counter()
    total_words = sum(len(row["text"].split()) for row in rows)
    for doc in mixes[0]:
        words_by_source[doc.source] += len(doc.text.split())
        assert rows[doc.doc_id]["text"].startswith(doc.text)
    assert words_by_source == {
        "a": round(total_words * 0.4),
        "b": round(total_words * 0.6),
    }
    assert sum(doc.text != rows[doc.doc_id]["text"] for doc in mixes[0]) <= 2
    for shard in range(5):
        shard_docs = [doc for doc in mixes[0] if doc.shard == shard]
        assert [doc.position for doc in shard_docs] == list(range(len(shard_docs)))
        assert {doc.source for doc in shard_docs} == {"a", "b"}


def test_mix_sources_handles_edge_case_rows(spark):
    mixture = mix_sources(table(spark, make_edge_case_documents()), (1, 1))
    usage_rows = mixture.usage().collect()
    usage_by_id = {row.doc_id: row for row in usage_rows}
    assert len(usage_rows) == len(make_edge_case_documents())
    assert [
        sum(row.taken for row in usage_rows if row.doc_id == doc_id)
        for doc_id in (900, 901, 902, 905)
    ] == [0, 0, 0, 180]
    assert all(row.taken <= 3 * row.size for row in usage_rows)
    assert (usage_by_id[906].source_size, usage_by_id[906].target) == (200_245, 200_125)
    mixed_df = mixture.documents()
    assert mixed_df.columns == DOCUMENTS_SCHEMA.names
    assert (
        sum(
            len(row.text.encode().split())
            for row in mixed_df.where("size = 'mine'").collect()
        )
        == 200_305
    )


def test_each_duplicate_row_is_sampled_at_most_three_times(spark):
    rows = [make_document(1, generate_text(1, 10), source="rare")] * 3 + [
        make_document(2, generate_text(2, 970), source="common")
    ]
    usage_df = (
        mix_sources(table(spark, rows), (1, 1), SMALL_BLOCK_SETTINGS)
        .usage()
        .select("doc_id", "size", "taken")
    )
    assert sorted(usage_df.collect()) == [(1, 10, 30)] * 3 + [(2, 970, 910)]


def test_rejects_too_many_sources_and_negative_weights(spark):
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(
            table(spark, make_edge_case_documents(0)), (1,), MixSettings(max_sources=1)
        )
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], MixSettings())
