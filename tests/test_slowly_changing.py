"""Test SCD Type 1, 2 and 3 merges against hand-computed results."""

import random
from datetime import datetime

from starload.model.schema import Table, integer, text, timestamp
from starload.operators.frames import create_literal_df
from starload.operators.scd1 import scd1_merge
from starload.operators.scd2 import ACTIVE_COLUMN, END, START_COLUMN, Scd2
from starload.operators.scd3 import Scd3
from starload.sources.scratch import materialize
from tests.support import assert_rows, at, collect_multiset, make_dataframe

LOADED = datetime(2022, 1, 1)
NOW = datetime(2024, 1, 1)
AUDIT_TIMESTAMP_FIELDS = tuple(map(timestamp, ("created_time", "update_time")))

SCD2 = Scd2(("key",), ("value",))
VERSIONS_TABLE = Table(
    "test",
    "versions",
    (
        text("key"),
        text("value"),
        *AUDIT_TIMESTAMP_FIELDS,
        timestamp(START_COLUMN),
        timestamp(END),
        integer(ACTIVE_COLUMN),
        text("hash_key"),
    ),
)
PRICES_TABLE = Table(
    "test",
    "prices",
    (
        text("key"),
        integer("price"),
        integer("last_price"),
        *AUDIT_TIMESTAMP_FIELDS,
        text("hash_key"),
    ),
)

# Each key maps to (existing versions, batch rows, expected versions). 'A1-3' is value A from day 1 to day 3, 'A1' is an
# open-ended version or a batch row, and '_' is a null value.
TYPE_2_CASES = {
    "new key": ("", "A1", "A1"),
    "not in the batch": ("A1-2 B2", "", "A1-2 B2"),
    "damaged but not in the batch": ("A1 A1 B2-9", "", "A1 A1 B2-9"),
    "damaged and in the batch": ("A1 A1 B2-9", "B3", "A1-2 B2"),
    "unchanged re-send": ("A1", "A3", "A1"),
    "one change": ("A1", "B3", "A1-3 B3"),
    "several changes": ("A1", "C5 B3", "A1-3 B3-5 C5"),
    "change to null": ("A1", "_3 _4", "A1-3 _3"),
    "starts as null": ("", "_1", "_1"),
    "late row": ("A5", "B3", "B3-5 A5"),
    "late row inside history": ("A1-5 B5", "C3", "A1-3 C3-5 B5"),
    "late row equal to its successor": ("A5", "A3", "A3-5 A5"),
    "tie with a stored version": ("A1", "B1", "A1"),
    "re-send, then change": ("A1", "A2 B3", "A1-3 B3"),
    "change and revert": ("A1", "B2 A3", "A1-2 B2-3 A3"),
    "new key with two rows": ("", "A1 B2", "A1-2 B2"),
    "rivals in the batch": ("A1", "B3 C3 _3", "A1-3 C3"),
    "repeated change": ("A1", "B2 B3", "A1-2 B2"),
}


def spans(spec):
    for span in spec.split():
        start, _, end = span[1:].partition("-")
        yield (
            None if span[0] == "_" else span[0],
            at(int(start)),
            at(int(end)) if end else None,
            int(not end),
        )


def merge(spark, cases):
    existing_rows = [
        dict(
            zip(("value", START_COLUMN, END, ACTIVE_COLUMN), span),
            key=key,
            created_time=span[1],
            update_time=LOADED,
        )
        for key, (existing_spec, *_) in cases.items()
        for span in spans(existing_spec)
    ]
    batch_rows = [
        {"key": key, "value": value, "created_time": created_time}
        for key, (_, batch_spec, *_) in cases.items()
        for value, created_time, *_ in spans(batch_spec)
    ]
    return SCD2.merge(
        make_dataframe(spark, VERSIONS_TABLE, existing_rows),
        make_dataframe(spark, VERSIONS_TABLE, batch_rows),
        NOW,
    )


def test_scd2_produces_expected_versions(spark, either_layout):
    expected = [
        (key, *span)
        for key, (*_, expected_spec) in TYPE_2_CASES.items()
        for span in spans(expected_spec)
    ]
    assert_rows(
        merge(spark, TYPE_2_CASES).select(
            "key", "value", START_COLUMN, END, ACTIVE_COLUMN
        ),
        expected,
    )


def test_scd2_sets_outcomes_and_audit_timestamps(spark):
    cases = {
        "changed": ("A2-3 B3", "C5 D1"),
        "idle": ("A1", ""),
        "same": ("A1", "A2"),
        "new": ("", "A4"),
    }
    merged_df = merge(spark, cases | {"closed": ("A1-2", "A3")})
    assert_rows(
        merged_df.select("key", "value", "outcome", "created_time", "update_time"),
        [
            ("changed", "D", "new_version", at(1), NOW),
            ("changed", "A", "history", at(1), LOADED),
            ("changed", "B", "expired", at(1), LOADED),
            ("changed", "C", "new_version", at(1), NOW),
            ("idle", "A", "untouched", at(1), LOADED),
            ("same", "A", "unchanged", at(1), LOADED),
            ("new", "A", "new_key", at(4), NOW),
            ("closed", "A", "reopened", at(1), LOADED),
        ],
    )


def test_scd2_preserves_extra_columns(spark):
    existing_df = make_dataframe(
        spark, VERSIONS_TABLE, [{"key": "k", "value": "A", START_COLUMN: at(1)}]
    ).selectExpr("*", "'kept' AS note")
    batch_df = make_dataframe(
        spark, VERSIONS_TABLE, [{"key": "k", "value": "B", "created_time": at(2)}]
    )
    assert_rows(
        SCD2.merge(existing_df, batch_df, NOW).select("value", "note"),
        [("A", "kept"), ("B", None)],
    )


def test_scd2_scans_existing_dimension_once(spark, configure, capsys):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = make_dataframe(
        spark,
        VERSIONS_TABLE,
        [{"key": "k", "value": "A", "created_time": at(1), START_COLUMN: at(1)}],
    )
    SCD2.merge(materialize(df), df, NOW).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_scd2_preserves_valid_history_and_is_idempotent_for_random_batches(
    spark, hot_keys
):
    rng = random.Random(3)
    existing_df = make_dataframe(spark, VERSIONS_TABLE, [])
    for _ in range(3):
        rows = [
            dict(
                key=rng.choice("aaabcd"),
                value=rng.choice(["A", "B", None]),
                created_time=at(rng.randrange(60)),
            )
            for _ in range(70)
        ]
        batch_df = make_dataframe(spark, VERSIONS_TABLE, rows)
        merged_df = materialize(SCD2.merge(existing_df, batch_df, NOW).drop("outcome"))
        assert SCD2.damage(merged_df).isEmpty()
        assert collect_multiset(
            existing_df, "key", "value", START_COLUMN
        ) <= collect_multiset(merged_df, "key", "value", START_COLUMN)
        existing_df = merged_df
    assert collect_multiset(
        SCD2.merge(existing_df, batch_df, LOADED).drop("outcome")
    ) == collect_multiset(existing_df)


def test_scd1_overwrites_all_attributes_from_latest_row(spark):
    existing_df = create_literal_df(
        spark,
        [("a", 500), ("b", 1), ("b", 2), ("c", 9), (None, 0)],
        "key string, score int",
    )
    batch_df = create_literal_df(
        spark,
        [("a", 600, 2), ("a", 550, 3), ("c", None, None)],
        "key string, score int, time int",
    )
    assert_rows(
        scd1_merge(existing_df, batch_df, ["key"], ["time"]),
        [("a", 550), ("b", 2), ("c", None)],
    )


def test_scd3_tracks_previous_price_and_is_idempotent(spark):
    # Each key maps to the existing (price, day), if any; the incoming revisions; and the expected (price, last_price).
    # Existing rows have a last_price of 8, and revisions have a last_price of 99.
    cases = {
        "same price": ((10, 1), [(10, 2)], (10, 8)),
        "one change": ((10, 1), [(12, 2)], (12, 10)),
        "several changes": ((10, 1), [(12, 2), (15, 3), (15, 4)], (15, 12)),
        "change and revert": ((10, 1), [(12, 2), (10, 3)], (10, 12)),
        "stale": ((10, 5), [(7, 3), (6, 5)], (10, 8)),
        "stale, then the same": ((10, 5), [(7, 3), (10, 6)], (10, 8)),
        "rivals": ((10, 1), [(9, 2), (10, 2)], (10, 8)),
        "stored without a price": ((None, 1), [(5, 2)], (5, None)),
        "revision without a price": ((10, 1), [(None, 2)], (10, 8)),
        "new": (None, [(5, 1), (5, 2)], (5, 99)),
        "new and changed": (None, [(5, 1), (6, 2)], (6, 5)),
    }

    def make_row(key, revision, last_price):
        return {
            "key": key,
            "price": revision[0],
            "created_time": at(revision[1]),
            "last_price": last_price,
        }

    existing_df = make_dataframe(
        spark,
        PRICES_TABLE,
        [
            make_row(key, revision, 8)
            for key, (revision, _, _) in cases.items()
            if revision
        ],
    )
    batch_df = make_dataframe(
        spark,
        PRICES_TABLE,
        [
            make_row(key, revision, 99)
            for key, (_, revisions, _) in cases.items()
            for revision in revisions
        ],
    )
    scd3 = Scd3(("key",), "price", "last_price")
    merged_df = materialize(scd3.merge(existing_df, batch_df, NOW))
    assert_rows(
        merged_df.select("key", "price", "last_price"),
        [(key, *case[2]) for key, case in cases.items()],
    )
    assert collect_multiset(
        scd3.merge(merged_df, batch_df, LOADED)
    ) == collect_multiset(merged_df)
