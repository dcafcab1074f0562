"""Tests that the MinHash search finds exactly the same document-item pairs as a brute-force comparison."""

import random
from fractions import Fraction

import pytest

from starload.llm import decontamination, queries
from starload.llm.decontamination import drop_contaminated, find_benchmark_matches
from starload.llm.sql import BENCHMARK_CONTAMINATION_SQL
from starload.sources.scratch import materialize
from tests.llm.corpus import (
    assert_matches_sql,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_multiset


def benchmark(spark, items):
    return table(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "benchmark",
    )


def containment(item, text):
    shingle_size = min(5, len(item.split()))
    item_shingles, doc_shingles = (
        {*zip(*(words[i:] for i in range(shingle_size)))}
        for words in (item.split(), text.split())
    )
    return Fraction(len(item_shingles & doc_shingles), len(item_shingles))


def test_sample_data_matches_sql_without_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        decontamination, "materialize", lambda df: df.explain() or materialize(df)
    )
    result_df = queries.benchmark_contamination(spark, small_dir)
    result_df.explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert_matches_sql(result_df, small_dir, BENCHMARK_CONTAMINATION_SQL)


def test_matches_brute_force_around_containment_threshold(spark, either_join):
    rng = random.Random(4)
    items = [
        generate_text(f"item {size}", size)
        for size in (3, 5, 6, 9, 14, 19, 20, 35, 36, 90, 300)
    ]
    texts = []
    for seed in range(300):
        item_words = rng.choice(items).split()
        for _ in range(rng.choice([0, 1, 1, 3])):
            item_words[rng.choice([0, -1, rng.randrange(len(item_words))])] = "changed"
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.choice([0, 3, 2_000])),
                    *item_words,
                    generate_text(-seed, rng.choice([0, 9])),
                ]
            )
        )
    scores = {
        (doc_id, item_id): containment(item, text)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: float(score) for pair, score in scores.items() if score >= Fraction(4, 5)
    }

    matches = find_benchmark_matches(
        table(spark, make_documents(texts)), benchmark(spark, enumerate(items))
    ).collect()
    assert 0.8 in expected.values() and len(matches) == len(expected)
    assert {(row.doc_id, row.item_id): row.containment for row in matches} == expected


def test_drop_contaminated_handles_edge_case_rows(spark):
    item = generate_text("item", 15)
    contaminated_docs = [
        make_document(1, f"{generate_text(1, 200_000)} {item.upper()}!"),
        *[make_document(None, item.replace(" ", ",\n"))] * 2,
    ]
    benchmark_df = benchmark(
        spark, [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "?!")]
    )
    clean_df = drop_contaminated(
        table(spark, [*make_edge_case_documents(), *contaminated_docs]), benchmark_df
    )
    assert collect_multiset(clean_df) == collect_multiset(
        table(spark, make_edge_case_documents())
    )


def test_empty_benchmark_has_no_matches_and_zero_threshold_is_rejected(spark):
    assert find_benchmark_matches(
        table(spark, make_edge_case_documents(0)), benchmark(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="min_containment"):
        find_benchmark_matches(
            table(spark, []), benchmark(spark, []), min_containment=0
        )
