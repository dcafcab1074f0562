"""Shared DuckDB SQL fragments for the jobs' reference queries, which read the input tables as views.

The queries favor readability and share no logic with the jobs, so tests can use them as an independent check.
"""

from __future__ import annotations

CUSTOMER_COLUMNS = (
    "customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, "
    "customer_band, credit_score, income_level, customer_occupation_category, created_time"
)
PRODUCT_COLUMNS = (
    "product_id, sku, name, product_description, package_type, product_category, product_size, "
    "product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, "
    "status, created_time"
)
SALES_COLUMNS = (
    "sales_date_key, customer_id, product_id, product_sku, order_id, unit_price, unit_cost, quantity, "
    "sales_timestamp, created_time"
)
FEED_COLUMNS = {
    "customer_load": CUSTOMER_COLUMNS,
    "product_load": PRODUCT_COLUMNS,
    "sales_load": SALES_COLUMNS,
}

TRACKED_COLUMNS = "account_status, customer_type, name, gender, email, dob, phone_number, city, state, country, zipcode"
PROFILE_COLUMNS = "account_status, customer_class, customer_band, credit_score, income_level, customer_occupation_category"

VALUE_EXPR = "(quantity * unit_price::DECIMAL(20, 2))"
COST_EXPR = "(quantity * unit_cost::DECIMAL(20, 2))"
MARGIN_EXPR = f"({VALUE_EXPR} - {COST_EXPR})"

# SQL cannot evaluate conditions stored as data, so the standard catalog's conditions are hardcoded by rule ID.
RULE_CONDITIONS = {
    "customer_load": {
        "check_cust_01": "account_status NOT IN (0, 1)",
        "check_cust_02": "customer_type NOT IN ('S', 'P', 'M')",
        "check_cust_03": "gender NOT IN ('M', 'F', 'O')",
        "check_cust_04": "customer_class NOT BETWEEN 1 AND 5",
        "check_cust_05": "customer_band NOT IN ('A', 'B', 'C', 'D', 'E')",
        "check_cust_06": "credit_score NOT BETWEEN 0 AND 800",
        "check_cust_07": "income_level NOT BETWEEN 1 AND 5",
        "check_cust_08": (
            "(customer_id || account_status || customer_type || email || dob || phone_number || address "
            "|| created_time) IS NULL"
        ),
    },
    "product_load": {
        "check_prod_01": "package_weight_unit NOT IN ('gm', 'kg', 'mg')",
        "check_prod_02": "status NOT IN (0, 1)",
        "check_prod_03": "(product_id || sku || name || price || created_time) IS NULL",
    },
    "sales_load": {
        "check_sales_01": "(customer_id || sales_date_key) IS NULL",
        "check_sales_02": "quantity = 0 OR unit_price = 0",
        "check_sales_03": "created_time < sales_timestamp",
    },
}

# (feed, column, condition) for each rule that restricts a single column to a set or range of values.
VALUE_CONDITIONS = [
    (feed, condition.split()[0], condition)
    for feed, rules in RULE_CONDITIONS.items()
    for condition in rules.values()
    if " NOT " in condition
]


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Substitute each of the comma-separated `columns` for {0} in `template` and join the results."""
    return separator.join(
        template.format(column.strip()) for column in columns.split(",")
    )


def greatest(key: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key in descending order, nulls last."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {format_columns('{0} DESC NULLS LAST', order_by)}) = 1"


def least(key: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key in ascending order, nulls first."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {format_columns('{0} ASC NULLS FIRST', order_by)}) = 1"


def all_not_null(columns: str) -> str:
    return format_columns("{0} IS NOT NULL", columns, " AND ")


def money(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(38, 2)"


def units(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def uuid_md5(expr: str) -> str:
    return f"md5({expr})::UUID::VARCHAR"


def change_hash(columns: str) -> str:
    return uuid_md5(
        format_columns(
            "coalesce(length({0}::VARCHAR) || ':' || {0}::VARCHAR, 'N')",
            columns,
            " || ",
        )
    )


def distinct_rows(feed: str) -> str:
    return f"(SELECT {FEED_COLUMNS[feed]}, min(load_date) AS load_date FROM {feed} GROUP BY ALL)"


def with_address_columns(source: str = "customer_load") -> str:
    address_fields = enumerate(("city", "state", "country", "zipcode"), start=2)
    address_exprs = ", ".join(
        f"if(address IS NULL, NULL, split_part(address, '|', {index})) AS {name}"
        for index, name in address_fields
    )
    return f"(SELECT *, {address_exprs} FROM {source})"


def violations(feed: str, source: str | None = None) -> str:
    """Build a subquery that returns each row once per violated rule. If given, `source` replaces the feed table."""
    rule_queries = (
        f"SELECT f.*, audit_rule_id, description FROM {source or feed} f "
        f"JOIN audit_rules ON lower(audit_rule_id) = '{rule_id}' WHERE {condition}"
        for rule_id, condition in RULE_CONDITIONS[feed].items()
    )
    return f"({' UNION ALL '.join(rule_queries)})"


def fails(feed: str) -> str:
    return f"coalesce({' OR '.join(RULE_CONDITIONS[feed].values())}, false)"


DISTINCT_SALES = distinct_rows("sales_load")

CUSTOMER_RECORDS = f"""(
    SELECT * FROM (
        SELECT customer_id, effective_start_date AS dated, true AS is_stored, {TRACKED_COLUMNS}, NULL::DATE AS known_on
        FROM dim_customer
        UNION ALL
        SELECT customer_id, created_time, false, {TRACKED_COLUMNS}, load_date FROM {with_address_columns()}
    ) WHERE {all_not_null("customer_id, dated")}
)"""

PRICE_POINTS = f"""(
    SELECT product_id, sku, created_time, max(price) AS price FROM product_load
    WHERE {all_not_null("product_id, sku, price, created_time")} GROUP BY ALL
)"""


def latest_products(attributes: str) -> str:
    return f"""(
        SELECT product_id, sku AS product_sku, {attributes} FROM (FROM dim_product UNION ALL BY NAME FROM product_load)
        {greatest("product_id, sku", f"created_time, {attributes}")}
    )"""


def latest_profiles(attributes: str) -> str:
    return f"""(
        SELECT customer_id, {attributes} FROM (FROM dim_customer_profile UNION ALL BY NAME FROM customer_load)
        {greatest("customer_id", f"created_time, {attributes}")}
    )"""


SALES_WITH_CATEGORY = f"""(
    SELECT *, product_category AS category
    FROM {DISTINCT_SALES} LEFT JOIN {latest_products("product_category")} USING (product_id, product_sku)
)"""
