"""Helpers for building small inputs and for comparing results with DuckDB."""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starload.model.retail import AUDIT_RULES, CUSTOMER_QUARANTINE, DIMENSIONS, FEEDS
from starload.plans.landing.jobs import FEED_RECORDS
from starload.plans.quality.catalog import build_default_catalog

INPUT_TABLES = (
    *(feed.delivered for feed in FEEDS),
    *DIMENSIONS,
    CUSTOMER_QUARANTINE,
    AUDIT_RULES,
    FEED_RECORDS,
)

FEBRUARY = date(2023, 2, 1)
MARCH = date(2023, 3, 1)
APRIL = date(2023, 4, 1)

MAX_CONCURRENT_JOBS = 4


def at(day):
    """Return midnight on the given day of January 2023."""
    return datetime(2022, 12, 31) + timedelta(days=day)


def customer(customer_id="C1", **overrides):
    """Build a fictional customer record whose defaults pass all audit rules."""
    record = {
        "customer_id": customer_id,
        "account_status": 1,
        "customer_type": "S",
        "name": "Test Person",
        "gender": "O",
        "email": f"{customer_id}@mail.example",
        "dob": date(1990, 1, 1),
        "phone_number": "000",
        "address": "1 Test Way|Town|State|Land|00001",
        "customer_class": 1,
        "customer_band": "A",
        "credit_score": 500,
        "income_level": 1,
        "customer_occupation_category": "Job",
        "created_time": at(1),
        "load_date": FEBRUARY,
    }
    return record | overrides


def product(product_id="P1", **overrides):
    """Build a product revision whose defaults pass all audit rules."""
    record = {
        "product_id": product_id,
        "sku": f"{product_id}-A",
        "name": "Soap",
        "price": Decimal("10.00"),
    }
    return record | {"created_time": at(1), "load_date": FEBRUARY} | overrides


def make_sale(order_id="O1", **overrides):
    """Build a sales line item whose defaults pass all audit rules."""
    record = {
        "sales_date_key": 20230110,
        "customer_id": "C1",
        "product_id": "P1",
        "product_sku": "P1-A",
        "order_id": order_id,
        "unit_price": Decimal("10.00"),
        "unit_cost": Decimal("6.00"),
        "quantity": 1,
        "sales_timestamp": at(10),
        "created_time": at(10),
        "load_date": FEBRUARY,
    }
    return record | overrides


def rule(rule_id, condition):
    return {
        "audit_rule_id": rule_id,
        "description": f"about {rule_id}",
        "sql_constraint": condition,
    }


def standard_rules():
    """Return the default rules plus the two extra sales rules covered by the jobs' reference SQL."""
    default_rules = [
        dict(zip(AUDIT_RULES.columns, astuple(default_rule)))
        for default_rule in build_default_catalog()
    ]
    return [
        *default_rules,
        rule("CHECK_SALES_02", "quantity = 0 OR unit_price = 0"),
        rule("check_sales_03", "created_time < sales_timestamp")
        | {"description": None},
    ]


def arrow(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    """Create a DataFrame from dicts using the table's schema, filling missing fields with null."""
    return spark.createDataFrame(arrow(table, rows), table.schema)


def write_inputs(data_dir, **rows_by_table):
    """Write all input tables as Parquet. Omitted tables are empty, except `audit_rules`, which gets the standard rules."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    rows_by_table.setdefault("audit_rules", standard_rules())
    for table in INPUT_TABLES:
        arrow_table = arrow(table, rows_by_table.pop(table.name, []))
        without_hash_key = arrow_table.select(
            [name for name in arrow_table.column_names if name != "hash_key"]
        )
        pq.write_table(without_hash_key, f"{data_dir}/{table.name}.parquet")
    assert not rows_by_table, "unknown tables"
    return str(data_dir)


def write_inbox(inbox_dir, **rows_by_subject):
    """Write one CSV file for each given feed, in a subdirectory named after the feed."""
    for feed in (feed for feed in FEEDS if feed.subject in rows_by_subject):
        Path(inbox_dir, feed.subject).mkdir(parents=True)
        with open(Path(inbox_dir, feed.subject, "sent.csv"), "w", newline="") as file:
            writer = csv.DictWriter(
                file, feed.columns, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows_by_subject[feed.subject])
    return str(inbox_dir)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view over each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def run_checks_concurrently(request, check):
    """Run `check` for each selected `name` parameter in the requesting class and return completed futures by name.

    On tables this small, jobs spend most of their time waiting on Spark, so several take about as long as one.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(check, name) for name in names}


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of row tuples, optionally selecting only the given columns."""
    return arrow_to_multiset((df.select(*columns) if columns else df).toArrow())


def assert_rows(df, expected):
    assert collect_multiset(df) == Counter(expected)


def assert_matches_sql(df, data_dir, sql):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert collect_multiset(df) == arrow_to_multiset(expected)


def arrow_to_multiset(table):
    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.9g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )
