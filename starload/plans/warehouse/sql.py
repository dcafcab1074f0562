"""DuckDB SQL reference queries for the end-to-end warehouse loads."""

from __future__ import annotations

from datetime import date

from starload.model.retail import CUSTOMERS, DIM_DATE
from starload.plans.dimensions.sql import (
    CALENDAR_DIMENSION_LOAD_SQL,
    CUSTOMER_PROFILE_SCD1_LOAD_SQL,
    CUSTOMER_SCD2_LOAD_SQL,
    DELIVERY_DATES,
    PRODUCT_SCD3_LOAD_SQL,
    customers_by_delivery_ctes,
    merged_customers,
    published_customers_sql,
)
from starload.plans.facts.sql import UNNUMBERED_FACTS_SQL
from starload.plans.landing.sql import landed
from starload.plans.quality.sql import (
    CUSTOMER_QUARANTINE_MERGE_SQL,
    PRODUCT_QUARANTINE_SQL,
    SALES_QUARANTINE_SQL,
    DUPLICATE_EMAIL_ROWS,
    UNIQUE_EMAIL_CHECK_SQL,
    customer_quarantine,
    shared,
)
from starload.plans.sql import (
    FEED_COLUMNS,
    DISTINCT_SALES,
    SALES_COLUMNS,
    distinct_rows,
    all_not_null,
    violations,
)


def _count(rows: str) -> str:
    return f"(SELECT count(*) FROM ({rows}))"


def _layer(
    layer: str, input_tables: str = "", empty: str = "", kept: bool = False
) -> str:
    count_exprs = {
        **{name: _count(f"FROM {name}") for name in input_tables.split()},
        **dict.fromkeys(empty.split(), "0"),
    }
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, {count_expr}::BIGINT AS rows_before, "
        f"{count_expr if kept else 0}::BIGINT AS rows_after"
        for name, count_expr in count_exprs.items()
    )


CREATE_WAREHOUSE_LAYERS_SQL = " UNION ALL ".join(
    [
        _layer("load_schema", "customer_load product_load sales_load customer_audit"),
        _layer("load_schema", empty="product_audit sales_audit audit_logs"),
        _layer("foreign_schema", "audit_rules", kept=True),
        _layer(
            "sales_mart_stage",
            empty="dim_customer_stage dim_customer_profile_stage dim_product_stage fact_sales",
        ),
        _layer(
            "sales_mart",
            "dim_customer dim_customer_profile dim_product",
            "fact_sales",
            kept=True,
        ),
        _layer("common_dims", empty="dim_date"),
    ]
)

CUSTOMER_FILES_TO_DIMENSION_SQL = published_customers_sql(
    merged_customers("dim_customer", landed(CUSTOMERS), DELIVERY_DATES[-1])
)

DUPLICATE_SKUS = f"SELECT DISTINCT product_id, sku FROM product_load WHERE {shared('product_load', 'sku', 'product_id')}"

_LOADED_ROW_QUERIES = {
    "audit_logs": [
        *(f"FROM {violations(feed, distinct_rows(feed))}" for feed in FEED_COLUMNS),
        UNIQUE_EMAIL_CHECK_SQL,
        DUPLICATE_SKUS,
    ],
    "customer_audit": [
        f"FROM {customer_quarantine(f'({CUSTOMER_QUARANTINE_MERGE_SQL})', DUPLICATE_EMAIL_ROWS)}"
    ],
    "product_audit": [
        PRODUCT_QUARANTINE_SQL,
        f"{DUPLICATE_SKUS} EXCEPT SELECT product_id, sku FROM ({PRODUCT_QUARANTINE_SQL})",
    ],
    "sales_audit": [SALES_QUARANTINE_SQL],
    "dim_customer": [CUSTOMER_SCD2_LOAD_SQL],
    "dim_customer_profile": [CUSTOMER_PROFILE_SCD1_LOAD_SQL],
    "dim_product": [PRODUCT_SCD3_LOAD_SQL],
    "fact_sales": [f"FROM {DISTINCT_SALES}"],
    "dim_date": ["FROM range(365)"],
}

WAREHOUSE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {' + '.join(map(_count, queries))} AS row_count"
    for table, queries in _LOADED_ROW_QUERIES.items()
)

# Declared maximum length of each string column in the mart.
_MAX_LENGTHS = {
    "dim_customer": "customer_id:100 customer_type:1 name:100 gender:1 phone_number:20 city:50 state:50 country:50 "
    "zipcode:20",
    "dim_customer_profile": "customer_id:100 customer_band:1 customer_occupation_category:20",
    "dim_product": "product_id:20 sku:50 name:20 package_type:20 product_category:20 product_size:20 "
    "product_unit_size_desc:30 package_weight_unit:5 brand_name:50",
    "fact_sales": "customer_id:100 product_id:20 product_sku:50 order_id:30",
    "dim_date": "day_name:9 day_name_short:3 month_name:9 month_name_short:3",
}
_MEASURES = ["sales_value", "sales_cost", "margin"]


def _check(table: str, column: str, check_name: str, violation_condition: str) -> str:
    count_expr = (
        f"count(*) - count(DISTINCT {column})"
        if check_name == "key"
        else f"count(*) FILTER ({violation_condition})"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name, count(*) AS rows_checked,
               {count_expr} AS violations, {f"max(length({column}))" if check_name == "length" else "NULL"}::INT AS longest
        FROM loaded_{table}"""


def _violates_foreign_key(
    parent_table: str, parent_column: str, foreign_key: str
) -> str:
    return f"({foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT {parent_column} FROM loaded_{parent_table} WHERE {parent_column} IS NOT NULL))"


_MART_CHECKS = [
    *(
        _check(table, column, "length", f"length({column}) > {max_length}")
        for table, length_specs in _MAX_LENGTHS.items()
        for column, max_length in (spec.split(":") for spec in length_specs.split())
    ),
    *(
        _check("dim_date", column, "required", f"{column} IS NULL")
        for column in DIM_DATE.columns
    ),
    *(
        _check("fact_sales", column, "required", f"{column} IS NULL")
        for column in [
            "sales_line_number",
            *SALES_COLUMNS.split(", "),
            *_MEASURES,
            "update_time",
        ]
    ),
    *(
        _check("fact_sales", column, "precision", f"abs({column}) >= 10000000")
        for column in _MEASURES
    ),
    _check("dim_date", "date_key", "key", ""),
    _check("fact_sales", "sales_line_number", "key", ""),
    _check(
        "fact_sales",
        "sales_date_key",
        "reference",
        _violates_foreign_key("dim_date", "date_key", "sales_date_key"),
    ),
    _check(
        "fact_sales",
        "customer_id",
        "reference",
        " OR ".join(
            _violates_foreign_key(table, "customer_id", "customer_id")
            for table in ("dim_customer", "dim_customer_profile")
        ),
    ),
]

LOADED_MART_VALIDATION_SQL = f"""
WITH loaded_dim_customer AS MATERIALIZED ({CUSTOMER_SCD2_LOAD_SQL}),
loaded_dim_customer_profile AS MATERIALIZED ({CUSTOMER_PROFILE_SCD1_LOAD_SQL}),
loaded_dim_product AS MATERIALIZED ({PRODUCT_SCD3_LOAD_SQL}),
loaded_fact_sales AS MATERIALIZED (SELECT *, row_number() OVER () AS sales_line_number FROM ({UNNUMBERED_FACTS_SQL})),
loaded_dim_date AS MATERIALIZED (FROM ({CALENDAR_DIMENSION_LOAD_SQL}) WHERE year = 2023)
{" UNION ALL ".join(_MART_CHECKS)}
"""


def _delivery_report_sql(delivery_number: int, delivery: date) -> str:
    feed_queries = {
        feed: f"(SELECT DISTINCT * FROM {feed} WHERE load_date = '{delivery}')"
        for feed in FEED_COLUMNS
    }
    violation_queries = (
        violations(feed, query) for feed, query in feed_queries.items()
    )
    return f"""
        SELECT DATE '{delivery}' AS load_date, {" + ".join(_count(f"FROM {query}") for query in violation_queries)} AS log_rows,
               (SELECT count(*) FROM lines WHERE load_date = '{delivery}') AS fact_rows,
               (SELECT count(*) FROM customers_{delivery_number}) AS customer_versions,
               (SELECT count(DISTINCT customer_id) FROM (
                   FROM dim_customer_profile UNION ALL BY NAME FROM customer_load WHERE load_date <= '{delivery}'
               )) AS profiles,
               (SELECT count(DISTINCT (product_id, sku)) FROM (
                   FROM dim_product UNION ALL BY NAME
                   FROM product_load WHERE load_date <= '{delivery}' AND {all_not_null("price, created_time")}
               ) WHERE {all_not_null("product_id, sku")}) AS products"""


WAREHOUSE_LOAD_RESTART_SQL = f"""
WITH lines AS MATERIALIZED {DISTINCT_SALES}, {customers_by_delivery_ctes()}
SELECT * FROM ({" UNION ALL ".join(_delivery_report_sql(*numbered_delivery) for numbered_delivery in enumerate(DELIVERY_DATES, start=1))})
WHERE load_date IN ({" UNION ".join(f"SELECT load_date FROM {feed}" for feed in FEED_COLUMNS)})
"""
