"""DuckDB SQL equivalents of the landing jobs."""

from __future__ import annotations

from starload.model.retail import CUSTOMERS, FEEDS, PRODUCTS, SALES
from starload.model.schema import Feed, Field
from starload.plans.sql import (
    CUSTOMER_COLUMNS,
    TRACKED_COLUMNS,
    format_columns,
    uuid_md5,
    with_address_columns,
)

_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPES = {
    "int": ("INTEGER", "[+-]?[0-9]+"),
    "decimal(9,2)": ("DECIMAL(9, 2)", r"[+-]?[0-9]+(\.[0-9]+)?"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
    ),
}


def validated_records(feed: Feed) -> str:
    """Build a query for the feed's typed data records, with `reason` and `column_name` set on invalid ones."""
    indexed_fields = list(enumerate(feed.fields, start=1))
    typed_columns = ", ".join(
        f"{_cast_field(field, f'v[{index}]')} AS {field.name}"
        for index, field in indexed_fields
    )
    error_clauses = " ".join(
        _fault(field, f"v[{index}]") for index, field in indexed_fields
    )
    return f"""
        SELECT * EXCLUDE (fault), fault[1] AS reason, fault[2] AS column_name FROM (
            SELECT file_id, record_no, feed, {typed_columns},
                   CASE WHEN NOT regexp_full_match(record_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN ['quoting', NULL]
                        WHEN len(v) != {len(feed.fields)} THEN ['field_count', NULL] {error_clauses} END AS fault
            FROM (
                SELECT *, list_transform(
                    regexp_extract_all(record_text || ',', '{_FIELD_PATTERN},', 1),
                    lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), nullif(f, ''))
                ) AS v
                FROM feed_records WHERE feed = '{feed.subject}' AND record_no != 1
            )
        )"""


def landed(feed: Feed) -> str:
    return f"""(
        SELECT file_id, {", ".join(feed.columns)} FROM ({validated_records(feed)})
        QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
    )"""


def _cast_field(field: Field, value_expr: str) -> str:
    if field.dtype.simpleString() == "string":
        return value_expr
    sql_type, pattern = _TYPES[field.dtype.simpleString()]
    year_check = (
        f" AND {value_expr} NOT LIKE '0000-%'"
        if pattern.startswith(_DATE_PATTERN)
        else ""
    )
    return f"if(regexp_full_match({value_expr}, '{pattern}'){year_check}, try_cast({value_expr} AS {sql_type}), NULL)"


def _fault(field: Field, value_expr: str) -> str:
    if field.max_length:
        return f"WHEN length({value_expr}) > {field.max_length} THEN ['length', '{field.name}']"
    return f"WHEN {value_expr} IS NOT NULL AND {_cast_field(field, value_expr)} IS NULL THEN ['type', '{field.name}']"


_HASH_COLUMNS = f"customer_id, {TRACKED_COLUMNS}"

LAND_CUSTOMER_FEED_SQL = f"""
SELECT file_id, {CUSTOMER_COLUMNS}, {uuid_md5(format_columns("{0}::VARCHAR", _HASH_COLUMNS, " || "))} AS hash_key_dim_customer
FROM {with_address_columns(landed(CUSTOMERS))}
"""

LAND_PRODUCT_FEED_SQL = f"SELECT * FROM {landed(PRODUCTS)}"

LAND_SALES_FEED_SQL = f"SELECT *, {uuid_md5('product_id || product_sku')} AS hash_key FROM {landed(SALES)}"

FEED_SCHEMA_MISFITS_SQL = " UNION ALL ".join(
    f"SELECT file_id, record_no, feed, reason, column_name FROM ({validated_records(feed)}) WHERE reason IS NOT NULL"
    for feed in FEEDS
)
