"""DuckDB batch queries that compute each stream's final result from the full input."""

from starload.plans.dimensions.sql import rebuild_history_sql
from starload.plans.sql import (
    DISTINCT_SALES,
    MARGIN_EXPR,
    PRICE_POINTS,
    PROFILE_COLUMNS,
    VALUE_EXPR,
    greatest,
    money,
    units,
    violations,
    with_address_columns,
)

STREAM_CUSTOMER_AUDIT_SQL = f"""
SELECT customer_id, audit_rule_id, count(*) AS violations,
       min(created_time) AS first_time, max(created_time) AS last_time
FROM {violations("customer_load")} GROUP BY ALL
"""

STREAM_CUSTOMER_SCD2_SQL = rebuild_history_sql(
    f"(SELECT *, created_time AS effective_start_date FROM {with_address_columns()})"
)

STREAM_PROFILE_UPSERT_SQL = f"""
SELECT customer_id, {PROFILE_COLUMNS}, created_time AS as_of
FROM (FROM dim_customer_profile UNION ALL BY NAME FROM customer_load WHERE created_time IS NOT NULL)
WHERE customer_id IS NOT NULL {greatest("customer_id", f"created_time, {PROFILE_COLUMNS}")}
"""

STREAM_EMAIL_CONFLICTS_SQL = """
SELECT email, count(*) AS holders, list_sort(list(first_time))[2] AS conflict_since
FROM (
    SELECT email, customer_id, min(created_time) AS first_time FROM customer_load WHERE email IS NOT NULL GROUP BY ALL
)
GROUP BY email HAVING holders > 1
"""

STREAM_PRODUCT_PRICES_SQL = f"""
SELECT product_id, sku, final_price AS price, max(p.price) FILTER (created_time = last_other) AS last_price,
       min(created_time) FILTER (last_other IS NULL OR created_time > last_other) AS price_since
FROM (
    SELECT *, max(created_time) FILTER (price != final_price) OVER (PARTITION BY product_id, sku) AS last_other
    FROM (SELECT *, arg_max(price, created_time) OVER (PARTITION BY product_id, sku) AS final_price FROM {PRICE_POINTS})
) p GROUP BY product_id, sku, final_price
"""

STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', sales_timestamp) AS hour_start, count(*) AS line_count, {units("quantity")} AS units,
       {money(VALUE_EXPR)} AS sales_value, {money(MARGIN_EXPR)} AS margin
FROM {DISTINCT_SALES} WHERE sales_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_SALES_AWAITING_CUSTOMER_SQL = """
SELECT sales_date_key, count(known.customer_id) AS released_rows,
       count(s.customer_id) - count(known.customer_id) AS held_rows, count(*) - count(s.customer_id) AS anonymous_rows
FROM sales_load s
LEFT JOIN (SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM customer_load) known
  ON known.customer_id = s.customer_id
GROUP BY ALL
"""
