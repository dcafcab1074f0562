"""Test deduplication, insert-if-absent, uniqueness checks, schema enforcement and surrogate keys."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, struct

from starload.model.constraints import CREDIT_SCORES, GENDERS, OneOf
from starload.model.schema import Table, integer, money, text
from starload.operators.bloom import filter_possible_matches
from starload.operators.checks import (
    find_invalid_values,
    find_orphan_keys,
    find_uniqueness_violations,
)
from starload.operators.dedup import (
    find_rows_to_insert,
    drop_duplicates,
    find_new_distinct_rows,
)
from starload.operators.frames import conform_to_schema_strict, create_literal_df
from starload.operators.numbering import assign_row_numbers
from starload.operators.skew import BROADCAST_BYTES_CONF_KEY
from starload.sources.scratch import materialize
from tests.support import assert_rows, collect_multiset

PRICED_TABLE = Table(
    "layer", "priced", (text("name", 3), integer("units"), money("price"))
)


def test_drop_duplicates_groups_nulls_separately_from_empty_strings(spark):
    df = create_literal_df(
        spark, [(1, "x")] * 3 + [(None, None)] * 2 + [(None, "")], "id int, name string"
    )
    assert_rows(
        drop_duplicates(df, ["id", "name"]),
        [(1, "x", 3), (None, None, 2), (None, "", 1)],
    )


def test_drop_duplicates_keeps_same_whole_row_regardless_of_input_order(spark):
    duplicates = [(1, "b", 1), (1, "a", 9), (1, "c", 0)]
    for rows in (duplicates, duplicates[::-1]):
        assert_rows(
            drop_duplicates(
                create_literal_df(spark, rows, "id int, x string, y int"), ["id"]
            ),
            [(1, "a", 9, 3)],
        )


def test_find_new_distinct_rows_is_null_safe_and_keeps_earliest_row(spark):
    incoming_df = create_literal_df(
        spark, [("a", 2), ("a", 1), (None, 1), ("b", 1)], "name string, day int"
    )
    existing_df = create_literal_df(spark, [(None,), ("b",)], "name string")
    assert_rows(
        find_new_distinct_rows(incoming_df, existing_df, ["name"], "day"), [("a", 1)]
    )


def test_find_rows_to_insert_skips_existing_keys(spark):
    incoming_df = create_literal_df(
        spark,
        [(1, "new"), (2, "late"), (2, "early"), (None, "new")],
        "id int, note string",
    )
    existing_df = create_literal_df(
        spark, [(1, "old"), (None, "old")], "id int, note string"
    )
    assert_rows(
        find_rows_to_insert(incoming_df, existing_df, struct("id"), ["id", "note"]),
        [(2, "early")],
    )


def test_uniqueness_check_flags_only_values_shared_by_distinct_keys(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (5, None),
        (6, ""),
        (None, ""),
    ]
    df = create_literal_df(spark, rows, "id int, email string")
    assert_rows(find_uniqueness_violations(df, "email", ["id"]), [("b", 2), ("", 2)])


def test_value_checks_allow_nulls_and_use_inclusive_bounds(spark):
    rows = [
        ("M", -1, "it's"),
        ("m", 0, "a\\b"),
        ("", 800, "its"),
        (None, 801, None),
        ("F", None, None),
    ]
    df = create_literal_df(spark, rows, "gender string, score int, note string")
    violations_df = find_invalid_values(
        df, {"gender": GENDERS, "score": CREDIT_SCORES, "note": OneOf(("it's", "a\\b"))}
    )
    assert_rows(
        violations_df.select("bad_value"), [("m",), ("",), ("-1",), ("801",), ("its",)]
    )


def test_orphan_check_ignores_foreign_keys_containing_null(spark):
    child_df = create_literal_df(
        spark, [(1, 1), (1, 2), (1, 2), (None, 3)], "a int, b int"
    )
    parent_df = create_literal_df(spark, [(1, 1), (1, 1), (1, None)], "a int, b int")
    assert_rows(
        find_orphan_keys(child_df, parent_df, ["a", "b"], rows=count("*")), [(1, 2, 2)]
    )


def test_conform_to_schema_strict_casts_by_name_and_fills_missing_columns(spark):
    df = create_literal_df(
        spark,
        [("1.005", "😀😀😀", "dropped")],
        "price string, name string, extra string",
    )
    assert_rows(
        conform_to_schema_strict(df, PRICED_TABLE), [("😀😀😀", None, Decimal("1.01"))]
    )


@pytest.mark.parametrize(
    "column, value", [("name", "four"), ("units", "zz"), ("price", "9999999.995")]
)
def test_conform_to_schema_strict_rejects_invalid_values(spark, column, value):
    with pytest.raises(PySparkException, match=f"layer.priced.{column}"):
        conform_to_schema_strict(
            create_literal_df(spark, [(value,)], f"{column} string"), PRICED_TABLE
        ).collect()


@pytest.mark.parametrize("broadcast_runs", [7, 6])
def test_row_numbers_are_consecutive_regardless_of_file_splits(
    spark, configure, either_layout, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(
        "starload.operators.numbering.MAX_BROADCAST_RUNS", broadcast_runs
    )
    configure("parquet.block.size", 2048)
    materialized_df = materialize(
        spark.range(0, 5000, numPartitions=3).selectExpr(
            "-(id DIV 1000) AS batch", "id"
        )
    )
    baseline_rows = collect_multiset(
        assign_row_numbers(materialized_df, "number", after=10, order=["batch"])
    )
    configure("spark.sql.files.maxPartitionBytes", 2048)
    assert (
        collect_multiset(
            assign_row_numbers(materialized_df, "number", after=10, order=["batch"])
        )
        == baseline_rows
    )
    sorted_rows = sorted(
        (batch, row_number) for batch, _, row_number in baseline_rows.elements()
    )
    assert [row_number for _, row_number in sorted_rows] == list(range(11, 5011))


def test_ordered_row_numbering_rejects_unsorted_files(spark):
    with pytest.raises(PySparkException, match="not sorted"):
        assign_row_numbers(
            materialize(spark.range(0, 9, numPartitions=1).selectExpr("id % 2 AS odd")),
            "n",
            order=["odd"],
        )


def test_row_numbers_match_with_and_without_broadcast_offsets(spark, monkeypatch):
    materialized_df = materialize(spark.range(0, 60, numPartitions=6))
    broadcast_result = collect_multiset(assign_row_numbers(materialized_df, "number"))
    monkeypatch.setattr("starload.operators.numbering.MAX_BROADCAST_RUNS", 1)
    assert (
        collect_multiset(assign_row_numbers(materialized_df, "number"))
        == broadcast_result
    )


@pytest.mark.parametrize(
    "filter_bytes, most_passed", [(1 << 20, 1_010), (2_048, 6_000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, filter_bytes, most_passed
):
    configure(BROADCAST_BYTES_CONF_KEY, filter_bytes)
    df = spark.range(100_000).selectExpr("id", "nullif(id % 3, 0) AS sometimes_null")
    matches_df = df.filter("id % 100 = 0")
    candidate_rows = collect_multiset(
        filter_possible_matches(df, matches_df, df.columns)
    )
    assert (
        collect_multiset(matches_df) <= candidate_rows
        and candidate_rows.total() <= most_passed
    )


def test_row_numbering_requires_file_backed_rows(spark):
    with pytest.raises(PySparkException, match="only written rows"):
        assign_row_numbers(spark.range(3), "number").collect()
