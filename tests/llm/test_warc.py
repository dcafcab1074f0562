"""Round-trip tests for WARC archives, read both through the index and as plain files. All pages are synthetic."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from starload.llm import queries
from starload.llm.sql import ARCHIVED_PAGES_SQL
from starload.llm.warc import coalesce_ranges, write_archive
from tests.llm.corpus import assert_matches_sql, generate_text, table, write_corpus
from tests.support import assert_rows, collect_multiset

COMMON_PARAGRAPH = f"<p>{generate_text(0)}</p>"


def make_page(page_id, html, url="https://site.example/"):
    return {"page_id": page_id, "url": url, "html": html, "payload": 7}


def test_archived_sample_pages_match_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir), medium_dir, ARCHIVED_PAGES_SQL
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, either_join
):
    payloads = [
        "x" * 99,
        "é" * 50,
        "",
        None,
        COMMON_PARAGRAPH,
        COMMON_PARAGRAPH,
        COMMON_PARAGRAPH,
    ]
    data_dir = write_corpus(
        tmp_path,
        pages=[make_page(50 - i, html) for i, html in enumerate(payloads * 12)],
    )
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, ARCHIVED_PAGES_SQL
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        make_page(
            1,
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀",
            "https://site.example/é \r\nWARC-Type: fake",
        ),
        make_page(2, generate_text(1, 500_000), None),
        *[make_page(3, COMMON_PARAGRAPH)] * 2,
        *[make_page(4, COMMON_PARAGRAPH, "")] * 2,
        make_page(None, COMMON_PARAGRAPH),
        make_page(None, None, None),
    ]
    archive = write_archive(
        table(spark, rows, "pages"), str(tmp_path / "with space 100%")
    )
    actual = archive.pages(archive.index())
    expected = [
        (row["page_id"], row["url"], (row["html"] or "").encode()) for row in rows
    ]
    assert_rows(actual.select("page_id", "url", "payload"), expected)
    assert_rows(
        actual.filter("record_type = 'revisit'").select("page_id", "refers_to"),
        [(4, 3), (4, 3), (None, 3)],
    )


def test_output_files_are_standard_warc(spark, tmp_path):
    pages = table(
        spark,
        [make_page(page_id, COMMON_PARAGRAPH) for page_id in range(9)],
        "pages",
        partitions=1,
    )
    write_archive(pages, str(tmp_path), file_bytes=1_000)
    files = list((tmp_path / "records").iterdir())
    records = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    (response_id,) = (
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    )
    assert len(files) > 1 and Counter(
        record.get("WARC-Refers-To") for record in records
    ) == {None: 1, response_id: 8}


def test_decodes_only_selected_records_and_detects_corruption(spark, tmp_path):
    rows = [
        make_page(1, COMMON_PARAGRAPH),
        make_page(2, generate_text(2)),
        make_page(3, COMMON_PARAGRAPH),
    ]
    archive = write_archive(table(spark, rows, "pages", partitions=1), str(tmp_path))
    entry = archive.index().filter("page_id = 2").first()
    # Deliberately corrupt the second record.
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    revisit_index = archive.index().filter("page_id = 3")
    assert collect_multiset(archive.records(revisit_index), "payload") == Counter(
        [(None,)]
    )
    assert collect_multiset(archive.pages(revisit_index), "payload") == Counter(
        [(COMMON_PARAGRAPH.encode(),)]
    )
    with pytest.raises(PythonException):
        archive.records(archive.index()).collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 200),
        (251, 60),
        (311, 40),
        (351, 1),
    ]
    groups = coalesce_ranges(
        ({"offset": offset, "length": length} for offset, length in ranges), 5, 100
    )
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41],
        [51],
        [251, 311],
        [351],
    ]
