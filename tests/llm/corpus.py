"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import collect_multiset, arrow_to_multiset, connect_duckdb

# Column names the operators use internally, included to catch name collisions.
COLLIDING_COLUMNS = "key row words position size rank before fingerprint host label score shard slot count payload text_hash"

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    + [
        ("n_chars", pa.int64()),
        *((name, pa.string()) for name in COLLIDING_COLUMNS.split()),
    ]
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("toxic", pa.int32()), ("text", pa.string())]
    ),
    "benchmark": pa.schema(
        [("item_id", pa.int64()), ("text", pa.string()), ("doc_id", pa.string())]
    ),
    "pages": pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("html", pa.string()),
            ("payload", pa.int32()),
        ]
    ),
}


def generate_text(
    seed,
    num_words=60,
    syllables=("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "ve", "du", "fa", "go"),
):
    """Generate deterministic random text that shares no passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_document(doc_id, text, **overrides):
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": "xx",
        "source": "web",
        "n_chars": text and len(text) or None,
    }
    return dict.fromkeys(COLLIDING_COLUMNS.split(), "mine") | row | overrides


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents(long_text_words=200_000):
    """Build documents with nulls in every column, blank, very long and duplicate texts, and a duplicate row.

    IDs start at 900.
    """
    return [
        make_document(900, None),
        make_document(901, ""),
        make_document(902, " \t\n\x0b\x0c\r"),
        make_document(903, generate_text("long", long_text_words)),
        make_document(904, generate_text("twin")),
        make_document(905, generate_text("twin"), lang=None, source=None, n_chars=None),
        *[make_document(906, generate_text("repeated"))] * 2,
        make_document(907, "Ünï cödé İ 😀 \x00 漢字 Σ"),
        make_document(None, generate_text("nameless")),
        dict.fromkeys(DOCUMENTS_SCHEMA.names),
    ]


def table(spark, rows, table_name="documents", partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
    ).coalesce(partitions)


def write_corpus(data_dir, **rows_by_table):
    """Write every input table to `data_dir` as Parquet. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that the leading columns of `actual_df` match the result of running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual_df.columns[: expected.num_columns] == expected.column_names
    assert collect_multiset(actual_df, *expected.column_names) == arrow_to_multiset(
        expected
    )
