"""Tests for CSV record parsing, record splitting, and atomic, idempotent file landing.

All records are synthetic, and many are deliberately malformed.
"""

import csv
import io
import itertools
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from starload.model.retail import PRODUCTS, SALES
from starload.model.schema import day, integer, money, text, timestamp
from starload.operators.frames import create_literal_df
from starload.plans.landing import feed_schema_misfits
from starload.plans.landing.files import (
    FILE_REGISTER,
    REJECTED_RECORDS,
    land_csv_folder,
    land_folder,
)
from starload.plans.landing.jobs import SCHEMA_VIOLATIONS
from starload.sources.csv_files import read_lines, assemble_records
from starload.sources.csv_records import parse_records
from starload.sources.warehouse import Warehouse
from tests.support import FEBRUARY, MARCH, assert_rows, collect_multiset, connect_duckdb

FIELDS = (
    text("name", 3),
    integer("units"),
    money("price"),
    day("day"),
    timestamp("time"),
)
SALE_RECORD = (
    "20230110,C1,P1,P1-A,O1,10.00,6.00,1,2023-01-10 00:00:00,2023-01-10 00:00:00"
)


def parse_text_records(spark, records, fields=FIELDS):
    return parse_records(
        create_literal_df(
            spark, [(record,) for record in records], "record_text string"
        ),
        fields,
    )


def test_parses_valid_records(spark):
    valid_records = {
        ",,,,": (None, None, None, None, None),
        '"",+7,1.005,2024-02-29,2023-03-12 02:30:00.5': (
            "",
            7,
            Decimal("1.01"),
            date(2024, 2, 29),
            datetime(2023, 3, 12, 2, 30, 0, 500000),
        ),
        '""",\n","-2147483648","-1.005",,': (
            '",\n',
            -(2**31),
            Decimal("-1.01"),
            None,
            None,
        ),
        f"😀\\ ,{'0' * 50}1,{'0' * 50}9999999.994{'9' * 50},,": (
            "😀\\ ",
            1,
            Decimal("9999999.99"),
            None,
            None,
        ),
    }
    assert_rows(
        parse_text_records(spark, valid_records),
        [(record, *values, None, None) for record, values in valid_records.items()],
    )


def test_invalid_records_report_first_matching_error(spark):
    records_by_error = {
        ("quoting", None): [
            '"a,,,,',
            'a"b,,,,',
            '"a"b,,,,',
            "a\nb,,,,",
            ',,,, ""',
            ",,,,\r",
            '"',
        ],
        ("field_count", None): ["", ",,,", "four,,,,,"],
        ("length", "name"): ["four,x,,,", '"a""bc",,,,'],
        ("type", "units"): [
            f",{units},x,,"
            for units in ('""', " 1", "1.0", "2147483648", "-", "١", '"1\n"')
        ],
        ("type", "price"): [
            f",,{price},,"
            for price in (".5", "5.", "1e3", "9999999.995", '"1,000"', "NaN")
        ],
        ("type", "day"): [
            f",,,{date_str},"
            for date_str in ("2023-02-29", "2023-1-01", "2023", "0000-01-01")
        ],
        ("type", "time"): [
            f",,,,2023-01-01{time_str}"
            for time_str in (
                "",
                " 24:00:00",
                " 00:00:60",
                "T00:00:00",
                " 00:00:00.1234567",
            )
        ],
    }
    expected = [
        (record, *error)
        for error, records in records_by_error.items()
        for record in records
    ]
    assert_rows(
        parse_text_records(spark, [row[0] for row in expected]).select(
            "record_text", "reason", "column_name"
        ),
        expected,
    )


def split_fields_reference(record):
    """Split a record into fields character by character, or return None if its quoting is invalid."""
    fields, state = [None], "start"
    for char in record:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, None], "start"
        elif state == "start" and char == '"':
            fields[-1], state = "", "quoted"
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            fields[-1], state = (fields[-1] or "") + char, "plain"
    return None if state == "quoted" else fields


def test_field_splitting_matches_reference_for_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('",\n\\😀', repeat=length)
    ]
    results = collect_multiset(
        parse_text_records(spark, records, [text("left"), text("right")]),
        "record_text",
        "reason",
        "left",
        "right",
    )
    assert results.total() == len(records)
    for record, reason, *values in results:
        fields = split_fields_reference(record)
        assert reason == (
            "quoting" if fields is None else "field_count" if len(fields) != 2 else None
        ), record
        assert reason or values == fields, record


def test_long_quoted_field_is_not_truncated(spark):
    note = 'say "hi",\n' * 50_000
    record = '"' + note.replace('"', '""') + '"'
    assert_rows(
        parse_text_records(spark, [record], [text("note")]).drop("record_text"),
        [(note, None, None)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_input_splits(
    spark, configure, tmp_path, warehouse_dir, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 1024)
    rng = random.Random(8)
    tokens = ['"', ",", "\n", "\r\n", "\\", "é"]
    descriptions = [
        "x" + "".join(rng.choices(tokens, k=rng.choice([0, 5, 900]))) for _ in range(60)
    ]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, PRODUCTS.columns, lineterminator=line_end)
    writer.writeheader()
    writer.writerows(
        {"package_weight": i, "product_description": description}
        for i, description in enumerate(descriptions)
    )
    (tmp_path / "products.csv").write_bytes(buffer.getvalue().encode())

    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        land_folder(
            commit, PRODUCTS, str(tmp_path / "products.csv"), FEBRUARY, line_end
        )
    assert_rows(
        warehouse.read(PRODUCTS.landing).select(
            "package_weight", "product_description"
        ),
        enumerate(descriptions),
    )


def split_records_reference(content):
    """Split file content character by character, returning (text, unclosed) for each record."""
    records, state = [""], "start"
    for char in content:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        else:
            state = (
                "start"
                if char in ",\n"
                else "quoted" if char == '"' and state != "plain" else "plain"
            )
        if char == "\n" and state == "start":
            records.append("")
        else:
            records[-1] += char
    *complete_records, remainder = records
    return [(record, False) for record in complete_records] + [
        (line, True) for line in remainder.split("\n")[:-1]
    ]


def test_record_splitting_matches_reference_for_random_text(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 64)
    rng, expected = random.Random(3), []
    for file_no in range(25):
        content = (
            "".join(rng.choices('",\na', [2, 2, 2, 1], k=rng.choice([5, 40, 300])))
            + "\n"
        )
        (tmp_path / str(file_no)).write_text(content)
        expected += [
            (str(file_no), record_no, *record)
            for record_no, record in enumerate(
                split_records_reference(content), start=1
            )
        ]
    records_df = assemble_records(read_lines(spark.read, str(tmp_path)))
    assert_rows(
        records_df.selectExpr(
            "substring_index(source_file, '/', -1)", *records_df.columns[1:]
        ),
        expected,
    )


def test_stray_quote_rejects_one_record_and_unclosed_quote_rejects_remaining_lines(
    spark, tmp_path, warehouse_dir
):
    malformed_record = SALE_RECORD.replace("C1", 'C"1')
    files = {
        "inches": ['date,size 5",x', SALE_RECORD, SALE_RECORD, SALE_RECORD],
        "strays": [
            "header",
            SALE_RECORD,
            malformed_record,
            SALE_RECORD,
            SALE_RECORD,
            malformed_record,
            SALE_RECORD,
        ],
        "unclosed": ["header", SALE_RECORD, f'"{SALE_RECORD}', SALE_RECORD],
        "headless": ['"header', SALE_RECORD],
    }
    (tmp_path / "in" / "sales").mkdir(parents=True)
    for file_name, records in files.items():
        (tmp_path / "in" / "sales" / file_name).write_text(
            "".join(f"{record}\n" for record in records)
        )
    file_name = "substring_index(source_file, '/', -1)"
    for _ in range(2):
        report_df = land_csv_folder(spark, str(tmp_path / "in"), warehouse_dir)
        assert_rows(
            report_df.selectExpr(file_name, *report_df.columns[2:]),
            [
                ("inches", "landed", None, 3, 0, 30, Decimal(48)),
                ("strays", "refused", 3, 0, 0, 0, 0),
                ("unclosed", "refused", 3, 0, 0, 0, 0),
                ("headless", "refused", 1, 0, 0, 0, 0),
            ],
        )
    rejected_by_file = {"strays": (3, 6), "unclosed": (3, 4), "headless": (1, 2)}
    assert_rows(
        Warehouse(spark, warehouse_dir)
        .read(REJECTED_RECORDS)
        .selectExpr(file_name, "record_no", "record_text"),
        [
            (file, record_no, files[file][record_no - 1])
            for file, record_nos in rejected_by_file.items()
            for record_no in record_nos
        ],
    )


def test_file_landing_is_atomic_and_idempotent(
    spark, tmp_path, warehouse_dir, either_layout
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "good.csv").write_text(f"any header\n{SALE_RECORD}\n{SALE_RECORD}\n")
    (inbox / "bad.csv").write_text(f"header\n{SALE_RECORD}\n{SALE_RECORD},extra\n")
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        land_folder(commit, SALES, str(inbox), FEBRUARY)
    (inbox / "bare.csv").write_text("header\n")
    (inbox / "a [1].csv").write_text(f"header\n{SALE_RECORD}")
    with warehouse.commit() as commit:
        assert land_folder(commit, SALES, str(inbox), MARCH).verdicts.count() == 2

    file_name_expr = "url_decode(substring_index(source_file, '/', -1))"
    assert_rows(
        warehouse.read(SALES.landing).selectExpr(file_name_expr, "load_date"),
        [("good.csv", FEBRUARY), ("good.csv", FEBRUARY), ("a [1].csv", MARCH)],
    )
    assert_rows(
        warehouse.read(FILE_REGISTER).selectExpr(
            file_name_expr, "status", "data_records"
        ),
        [
            ("good.csv", "landed", 2),
            ("bad.csv", "refused", 2),
            ("bare.csv", "landed", 0),
            ("a [1].csv", "landed", 1),
        ],
    )
    assert_rows(
        warehouse.read(REJECTED_RECORDS).selectExpr(
            file_name_expr, "record_no", "reason", "record_text"
        ),
        [("bad.csv", 3, "field_count", f"{SALE_RECORD},extra")],
    )


def test_rejects_non_utf8_file(spark, tmp_path, warehouse_dir):
    (tmp_path / "latin.csv").write_text(
        f"header\n{SALE_RECORD.replace('C1', 'Zoë')}\n", encoding="latin-1"
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        land_folder(commit, SALES, str(tmp_path / "latin.csv"), FEBRUARY)
    assert commit.read(SALES.landing).isEmpty()
    rejected_df = commit.read(REJECTED_RECORDS).select("reason", "record_text")
    assert_rows(
        rejected_df,
        [("encoding", SALE_RECORD.replace("C1", "Zo\N{REPLACEMENT CHARACTER}"))],
    )


def test_empty_folder_lands_no_files(spark, tmp_path):
    with Warehouse(spark).commit() as commit:
        assert land_folder(commit, SALES, str(tmp_path), FEBRUARY).verdicts.isEmpty()


def test_schema_violations_are_written_with_raw_text(spark, odd_dir, warehouse_dir):
    violations_df = feed_schema_misfits(spark, odd_dir, warehouse_dir)
    written_records = collect_multiset(
        Warehouse(spark, warehouse_dir).read(SCHEMA_VIOLATIONS),
        "source_file",
        "record_no",
        "record_text",
    )
    source_records = (
        connect_duckdb(odd_dir)
        .sql("SELECT file_id::VARCHAR, record_no, record_text FROM feed_records")
        .fetchall()
    )
    assert set(collect_multiset(violations_df, "reason")) == {
        ("quoting",),
        ("field_count",),
        ("length",),
        ("type",),
    }
    assert len(written_records) == violations_df.count()
    assert set(written_records) <= set(source_records)
