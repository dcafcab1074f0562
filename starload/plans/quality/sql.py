"""DuckDB SQL queries that compute the expected results of the data quality jobs."""

from __future__ import annotations

from starload.plans.sql import (
    CUSTOMER_COLUMNS,
    FEED_COLUMNS,
    DISTINCT_SALES,
    PRODUCT_COLUMNS,
    RULE_CONDITIONS,
    SALES_COLUMNS,
    VALUE_EXPR,
    VALUE_CONDITIONS,
    distinct_rows,
    format_columns,
    fails,
    all_not_null,
    least,
    money,
    uuid_md5,
    violations,
)


def shared(table: str, column: str, key: str) -> str:
    """Build a predicate that is true if a row's `column` value maps to multiple keys in `table`. It is never null."""
    values = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT [{key}]) > 1"
    return f"coalesce({column} IN ({values}), false)"


def customer_quarantine(existing: str, candidates: str) -> str:
    return f"""(
        SELECT {CUSTOMER_COLUMNS}, false AS is_new FROM {existing}
        UNION ALL (
            SELECT {CUSTOMER_COLUMNS}, true FROM {candidates} ANTI JOIN {existing} USING (customer_id)
            WHERE customer_id IS NOT NULL {least("customer_id", f"created_time, {CUSTOMER_COLUMNS}")}
        )
        UNION ALL SELECT *, true FROM (
            SELECT {CUSTOMER_COLUMNS} FROM {candidates} WHERE customer_id IS NULL
            EXCEPT SELECT {CUSTOMER_COLUMNS} FROM {existing}
        )
    )"""


def _log(feed: str, record_id: str) -> str:
    return f"""
        SELECT {record_id} AS record_id, 'load_schema.{feed}' AS table_name, audit_rule_id, description
        FROM {violations(feed)}"""


DEDUP_CUSTOMER_FEED_SQL = f"SELECT * FROM {distinct_rows('customer_load')}"

DEDUP_SALES_FEED_SQL = "SELECT *, count(*) AS copies FROM sales_load GROUP BY ALL"

DEDUP_PRODUCT_REVISIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY product_id, sku, created_time) AS copies FROM product_load
{least("product_id, sku, created_time", f"{PRODUCT_COLUMNS}, load_date")}
"""

DUPLICATE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, load_date, sum(n)::BIGINT AS rows_in, count(*) AS rows_kept,
           sum(n - 1)::BIGINT AS rows_removed, count(*) FILTER (load_date > first_seen) AS rows_seen_before
    FROM (
        SELECT load_date, count(*) AS n, min(load_date) OVER (PARTITION BY {columns}) AS first_seen
        FROM {feed} GROUP BY {columns}, load_date
    ) GROUP BY load_date""" for feed, columns in FEED_COLUMNS.items())

AUDIT_CUSTOMER_FEED_SQL = _log("customer_load", "customer_id")
AUDIT_PRODUCT_FEED_SQL = _log("product_load", "concat_ws(', ', product_id, sku)")
AUDIT_SALES_FEED_SQL = _log("sales_load", uuid_md5("product_id || product_sku"))

CUSTOMER_QUARANTINE_MERGE_SQL = "SELECT * FROM " + customer_quarantine(
    "customer_audit", f"(FROM customer_load WHERE {fails('customer_load')})"
)

PRODUCT_QUARANTINE_SQL = f"""
WITH failing AS (FROM product_load WHERE {fails("product_load")})
(
    FROM failing WHERE {all_not_null("product_id, sku")}
    {least("product_id, sku", f"load_date, created_time, {PRODUCT_COLUMNS}")}
)
UNION ALL
SELECT {PRODUCT_COLUMNS}, min(load_date) FROM failing WHERE product_id IS NULL OR sku IS NULL GROUP BY ALL
"""

SALES_QUARANTINE_SQL = f"""
SELECT {SALES_COLUMNS}, min(load_date) AS load_date,
       string_agg(DISTINCT audit_rule_id, ',' ORDER BY audit_rule_id) AS broken_rules
FROM {violations("sales_load")} GROUP BY ALL
"""

QUARANTINE_RELEASE_SQL = f"""
SELECT customer_id,
       CASE WHEN count(sent_at) = 0 THEN 'no_news'
            WHEN bool_or(bad AND sent_at = latest) THEN 'still_failing' ELSE 'released' END AS verdict,
       max(sent_at) AS latest_time, count(sent_at) AS newer_rows, count(*) FILTER (bad) AS failing_rows
FROM (
    SELECT q.customer_id, sent_at, bad, max(sent_at) OVER (PARTITION BY q.customer_id) AS latest
    FROM customer_audit q
    LEFT JOIN (SELECT customer_id, created_time AS sent_at, {fails("customer_load")} AS bad FROM customer_load) f
      ON f.customer_id = q.customer_id AND sent_at > coalesce(q.created_time, '-infinity')
) GROUP BY customer_id
"""

DUPLICATE_EMAIL_ROWS = (
    f"(FROM customer_load WHERE {shared('customer_load', 'email', 'customer_id')})"
)

UNIQUE_EMAIL_CHECK_SQL = f"""
SELECT coalesce(customer_id, '') AS record_id, 'load_schema.customer_load' AS table_name, audit_rule_id, description
FROM (SELECT DISTINCT email, customer_id FROM {DUPLICATE_EMAIL_ROWS}) JOIN audit_rules ON audit_rule_id = 'unique_cust_01'
"""

UNIQUE_EMAIL_QUARANTINE_SQL = (
    f"SELECT * FROM {customer_quarantine('customer_audit', DUPLICATE_EMAIL_ROWS)}"
)

UNIQUE_SKU_ENFORCE_SQL = f"SELECT * FROM product_load WHERE NOT {shared('product_load', 'sku', 'product_id')}"


def _unique_check(
    feed: str, column: str, key: str, rule_id: str, dedup_key: str, enforce: bool
) -> str:
    removed_count = "count(*) FILTER (is_shared)" if enforce else "0::BIGINT"
    return f"""
        SELECT '{feed}' AS feed, '{rule_id}' AS audit_rule_id, count(DISTINCT {column}) FILTER (is_shared) AS conflicts,
               count(DISTINCT row({column}, {key})) FILTER (is_shared) AS log_rows,
               count(DISTINCT row({dedup_key})) FILTER (is_shared) AS quarantine_rows,
               {removed_count} AS rows_removed, count(*) - {removed_count} AS rows_kept
        FROM (SELECT *, {shared(feed, column, f"row({key})")} AS is_shared FROM {feed})"""


_CUSTOMER_IDENTITY = (
    f"customer_id, if(customer_id IS NULL, row({CUSTOMER_COLUMNS}), NULL)"
)
_EMAIL_CHECK = (
    "customer_load",
    "email",
    "customer_id",
    "unique_cust_01",
    _CUSTOMER_IDENTITY,
)

CHOSEN_UNIQUE_CHECK_SQL = _unique_check(*_EMAIL_CHECK, enforce=False)

CONFIGURED_UNIQUE_CHECKS_SQL = " UNION ALL ".join(
    [
        _unique_check(*_EMAIL_CHECK, enforce=True),
        _unique_check(
            "product_load",
            "sku",
            "product_id",
            "unique_prod_01",
            "product_id, sku",
            enforce=False,
        ),
        _unique_check(
            "sales_load",
            "order_id",
            "customer_id, sales_date_key",
            "unique_sales_01",
            SALES_COLUMNS,
            True,
        ),
    ]
)

UNIQUE_ORDER_CONFLICTS_SQL = """
SELECT order_id, customer_id, sales_date_key, concat_ws(', ', customer_id, sales_date_key) AS record_id,
       count(*) OVER (PARTITION BY order_id) AS owners, count(*) AS row_count
FROM sales_load WHERE order_id IS NOT NULL GROUP BY order_id, customer_id, sales_date_key QUALIFY owners > 1
"""

CLEAN_CUSTOMER_FEED_SQL = f"""
WITH passing AS (FROM {distinct_rows("customer_load")} WHERE NOT {fails("customer_load")})
SELECT * FROM passing WHERE NOT {shared("passing", "email", "customer_id")}
"""

INVALID_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS row_count,
           min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM {feed} WHERE {condition} GROUP BY {column}"""
    for feed, column, condition in VALUE_CONDITIONS
)

_REQUIRED_COLUMNS = {
    "customer_load": "customer_id, account_status, customer_type, email, dob, phone_number, address, created_time",
    "product_load": "product_id, sku, name, price, created_time",
    "sales_load": "sales_date_key, customer_id",
}

REQUIRED_FIELD_GAPS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, concat_ws(',', {format_columns("if({0} IS NULL, '{0}', NULL)", required)}) AS missing_columns,
           count(*) AS row_count
    FROM {feed} WHERE NOT ({all_not_null(required)}) GROUP BY missing_columns"""
    for feed, required in _REQUIRED_COLUMNS.items()
)

# Table name -> (primary key, required columns, predicate matching domain violations).
_MART_CONSTRAINTS = {
    "dim_customer": (
        "customer_id, effective_start_date",
        "customer_id, account_status, customer_type, email, dob, phone_number, city, state, country, zipcode, "
        "created_time, update_time, effective_start_date, is_active",
        "account_status NOT IN (0, 1) OR is_active NOT IN (0, 1) OR customer_type NOT IN ('S', 'P', 'M') "
        "OR gender NOT IN ('M', 'F', 'O')",
    ),
    "dim_customer_profile": (
        "customer_id",
        "customer_id, account_status",
        "account_status NOT IN (0, 1) OR customer_class NOT BETWEEN 1 AND 5 OR income_level NOT BETWEEN 1 AND 5 "
        "OR customer_band NOT IN ('A', 'B', 'C', 'D', 'E') OR credit_score NOT BETWEEN 0 AND 800 "
        "OR customer_occupation_category NOT IN ('Retired', 'Job', 'Business', 'Social', 'Student')",
    ),
    "dim_product": (
        "product_id, sku",
        "product_id, sku, name, price, created_time, update_time",
        "package_weight_unit NOT IN ('gm', 'kg', 'mg') OR status NOT IN (0, 1)",
    ),
}

MART_CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT row({key})) AS key_violations,
           count(*) FILTER (NOT ({all_not_null(required)})) AS null_violations,
           count(*) FILTER ({invalid_condition}) AS domain_violations,
           key_violations + null_violations + domain_violations = 0 AS may_publish
    FROM {table}"""
    for table, (key, required, invalid_condition) in _MART_CONSTRAINTS.items()
)

SALES_FOREIGN_KEY_CHECK_SQL = f"""
SELECT dimension, missing_key, missing_sku, count(*) AS row_count, min(load_date) AS first_load_date FROM (
    SELECT 'date' AS dimension, sales_date_key::VARCHAR AS missing_key, NULL::VARCHAR AS missing_sku, load_date
    FROM sales_load
    WHERE sales_date_key NOT IN (SELECT strftime(DATE '2023-01-01' + range::INT, '%Y%m%d')::INT FROM range(365))
    UNION ALL
    SELECT 'customer', customer_id, NULL, load_date
    FROM sales_load ANTI JOIN dim_customer USING (customer_id) ANTI JOIN customer_load USING (customer_id)
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'product', product_id, product_sku, load_date FROM sales_load
    ANTI JOIN (SELECT product_id, sku AS product_sku FROM dim_product UNION SELECT product_id, sku FROM product_load)
      USING (product_id, product_sku)
    WHERE {all_not_null("product_id, product_sku")}
) GROUP BY ALL
"""

_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, load_date, audit_rule_id, count(*) AS rows_checked,
           count(*) FILTER ({condition}) AS rows_failed
    FROM {feed} JOIN audit_rules ON lower(audit_rule_id) = '{rule_id}' GROUP BY load_date, audit_rule_id"""
    for feed, rules in RULE_CONDITIONS.items()
    for rule_id, condition in rules.items()
)

QUALITY_SCORECARD_SQL = f"""
SELECT *, rows_failed / rows_checked AS failure_rate,
       lag(rows_failed / rows_checked) OVER (PARTITION BY feed, audit_rule_id ORDER BY load_date) AS previous_rate
FROM ({_FAILURES})
"""

_VIOLATING_CUSTOMERS = f"""(
    SELECT DISTINCT audit_rule_id, customer_id FROM {violations("customer_load")} WHERE customer_id IS NOT NULL
)"""

AUDIT_REVIEW_SAMPLE_SQL = f"""
SELECT *,
       rank() OVER (PARTITION BY audit_rule_id ORDER BY md5(audit_rule_id || ':' || customer_id), customer_id)::INT
           AS pick,
       count(*) OVER (PARTITION BY audit_rule_id) AS population
FROM {_VIOLATING_CUSTOMERS} QUALIFY pick <= 20
"""

REVENUE_AT_RISK_SQL = f"""
SELECT audit_rule_id, count(DISTINCT b.customer_id) AS customers, count(DISTINCT l.customer_id) AS buyers,
       count(l.customer_id) AS line_count, {money(VALUE_EXPR)} AS sales_value
FROM audit_rules LEFT JOIN {_VIOLATING_CUSTOMERS} b USING (audit_rule_id) LEFT JOIN {DISTINCT_SALES} l ON l.customer_id = b.customer_id
WHERE starts_with(lower(audit_rule_id), 'check_cust_') GROUP BY audit_rule_id
"""

SALES_LOAD_RECONCILIATION_SQL = f"""
SELECT load_date, outcome, count(*) AS row_count, {money(VALUE_EXPR)} AS sales_value FROM (
    SELECT *, CASE
        WHEN sighting > 1 THEN 'repeat'
        WHEN {fails("sales_load")} THEN 'failed'
        WHEN customer_id IS NOT NULL
         AND NOT EXISTS (FROM dim_customer d WHERE d.customer_id = s.customer_id)
         AND NOT EXISTS (FROM customer_load c WHERE c.customer_id = s.customer_id AND c.load_date <= s.load_date)
        THEN 'orphan' ELSE 'clean' END AS outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY {SALES_COLUMNS} ORDER BY load_date) AS sighting FROM sales_load) s
) GROUP BY ALL
"""

RULE_CATALOG_REFRESH_SQL = """
SELECT *, CASE WHEN starts_with(lower(audit_rule_id), 'check_cust_') THEN 'customer_load'
               WHEN starts_with(lower(audit_rule_id), 'check_prod_') THEN 'product_load'
               WHEN starts_with(lower(audit_rule_id), 'check_sales_') THEN 'sales_load' END AS applies_to,
       applies_to IS NOT NULL AND sql_constraint IS NOT NULL AS runnable
FROM audit_rules
"""
