"""Test frequent itemsets, text similarity and connected components against brute-force results."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pytest

from starload.operators.components import connected_components
from starload.operators.frames import create_literal_df
from starload.operators.itemsets import Baskets
from starload.operators.similarity import find_similar_texts
from tests.support import assert_rows


def make_baskets(spark, baskets, tile_items):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, basket[0]]
    ]
    return Baskets(
        create_literal_df(spark, rows, "number int, item string"),
        "number",
        "item",
        tile_items,
    )


def random_baskets():
    rng = random.Random(4)
    return [
        sorted(rng.sample("abcdefghij", rng.choice([1, 2, 2, 3, 5, 9])))
        for _ in range(40)
    ] + [list("abcde")] * 3


@pytest.mark.parametrize("tile_items, min_baskets", [(256, 3), (3, 3), (3, 1), (8, 9)])
def test_frequent_pairs_match_brute_force(spark, tile_items, min_baskets):
    baskets = random_baskets()
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert expected
    assert_rows(
        make_baskets(spark, baskets, tile_items).frequent_pairs(min_baskets), expected
    )


def test_frequent_itemsets_match_brute_force(spark, either_layout):
    baskets = random_baskets()
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 11)
        for itemset in combinations(basket, size)
    )
    expected = [
        (itemset, count) for itemset, count in itemset_counts.items() if count >= 8
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_rows(make_baskets(spark, baskets, 4).frequent_sets(8), expected)


def test_oversized_baskets_count_toward_support_without_pair_expansion(spark):
    # Expanding either oversized basket into pairs would produce over a billion rows.
    oversized_basket = [f"item{i}" for i in range(50_000)]
    pairs_df = make_baskets(
        spark,
        [oversized_basket, oversized_basket, ["item1", "item2"], ["item3", "other"]],
        256,
    ).frequent_pairs(3)
    assert_rows(pairs_df, [("item1", "item2", 3, 3, 3)])


def test_oversized_baskets_of_frequent_items_skip_pair_expansion(spark):
    oversized_basket = [f"item{i}" for i in range(50_000)]
    baskets = [
        oversized_basket,
        oversized_basket,
        ["item1", "item2"],
        *([item] for item in oversized_basket),
    ]
    assert_rows(
        make_baskets(spark, baskets, 256).frequent_pairs(3),
        [("item1", "item2", 3, 4, 4)],
    )


def test_infrequent_items_are_pruned_before_pair_expansion(spark):
    # There are too many oversized baskets to skip them all, and expanding one would produce 450 million pairs.
    oversized_baskets = [
        ["bread", "milk", *(f"rare{basket_id}-{i}" for i in range(30_000))]
        for basket_id in range(4)
    ]
    assert_rows(
        make_baskets(spark, oversized_baskets, 256).frequent_pairs(3),
        [("bread", "milk", 4, 4, 4)],
    )


@cache
def edits(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.parametrize("small_block, max_edits", [(1000, 2), (3, 2), (3, 1)])
def test_similar_texts_match_brute_force(spark, hot_keys, small_block, max_edits):
    rng = random.Random(5)
    texts = {
        (rng.choice([1, 1, 1, 2]), "".join(rng.choices("aé😀 b", k=rng.randrange(7))))
        for _ in range(150)
    }
    texts |= {(3, "ab"), (3, "ba"), (4, "alone")}
    expected = [
        (block, a, b, edits(a, b))
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block and edits(a, b) <= max_edits
    ]
    df = create_literal_df(spark, [*texts, *texts], "block int, name string")
    assert_rows(
        find_similar_texts(df, ["block"], "name", max_edits, small_block), expected
    )


def test_similar_texts_deduplicate_deletion_variants_of_repeated_characters(spark):
    df = create_literal_df(
        spark, [(1, "x" * length) for length in range(80, 97)], "block int, name string"
    )
    assert_rows(
        find_similar_texts(df, ["block"], "name", 2).groupBy("distance").count(),
        [(1, 16), (2, 15)],
    )


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_connected_components_of_shuffled_chain_star_and_ring(
    spark, configure, monkeypatch, hot_keys, batch_rows
):
    # Tiny Arrow batches allow almost no merging within a task, which exercises the distributed steps.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    monkeypatch.setattr("starload.operators.components.LINKS_PER_MERGE", batch_rows)
    rng = random.Random(6)
    nodes = [f"n{i:03d}" for i in rng.sample(range(1000), 150)]
    chain = nodes[:80]
    star = nodes[80:140]
    ring = nodes[140:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    rng.shuffle(edges)
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(create_literal_df(spark, edges, "a string, b string")),
        expected,
    )
