"""DuckDB SQL reference queries for the report jobs."""

from starload.plans.sql import (
    SALES_WITH_CATEGORY,
    COST_EXPR,
    CUSTOMER_RECORDS,
    DISTINCT_SALES,
    MARGIN_EXPR,
    PRICE_POINTS,
    TRACKED_COLUMNS,
    VALUE_EXPR,
    all_not_null,
    greatest,
    money,
    latest_profiles,
    units,
)

CATEGORY_MARGIN_ROLLUP_SQL = f"""
SELECT CASE grouping(category, month) WHEN 0 THEN 'month' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, month, count(*) AS line_count,
       {money(VALUE_EXPR)} AS sales_value, {money(COST_EXPR)} AS sales_cost, {money(MARGIN_EXPR)} AS margin
FROM (SELECT *, date_trunc('month', sales_timestamp)::DATE AS month FROM {SALES_WITH_CATEGORY})
GROUP BY ROLLUP (category, month)
"""

_TO_DATE = ", ".join(
    f"sum(sales_value) OVER (PARTITION BY category, date_trunc('{period}', d) ORDER BY d) AS {period}_to_date"
    for period in ("week", "month", "quarter", "year")
)

DAILY_SALES_TO_DATE_SQL = f"""
WITH days AS (SELECT DATE '2023-01-01' + range::INT AS d, strftime(d, '%Y%m%d')::INT AS date_key FROM range(365)),
booked AS (FROM {SALES_WITH_CATEGORY} WHERE sales_date_key IN (SELECT date_key FROM days)),
grid AS (SELECT category, unnest((SELECT list(days) FROM days), recursive := true) FROM booked GROUP BY category)
SELECT category, date_key, line_count, sales_value, {_TO_DATE} FROM (
    SELECT grid.category, d, date_key, count(sales_date_key) AS line_count, {money(VALUE_EXPR)} AS sales_value
    FROM grid LEFT JOIN booked ON sales_date_key = date_key AND booked.category IS NOT DISTINCT FROM grid.category
    GROUP BY ALL
)
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT quarter_start, category,
       row_number() OVER (PARTITION BY quarter_start, category ORDER BY margin DESC, product_id, product_sku)::INT
           AS margin_rank,
       product_id, product_sku, margin, units
FROM (
    SELECT date_trunc('quarter', sales_timestamp)::DATE AS quarter_start, category, product_id, product_sku,
           {money(MARGIN_EXPR)} AS margin, {units("quantity")} AS units
    FROM {SALES_WITH_CATEGORY} WHERE {all_not_null("product_id, product_sku, sales_timestamp")} GROUP BY ALL
) QUALIFY margin_rank <= 10
"""

_SEGMENT_COLUMNS = "customer_band, income_level, customer_occupation_category"

PROFILE_SEGMENT_CUBE_SQL = f"""
SELECT lpad(bin(7 - grouping({_SEGMENT_COLUMNS})), 3, '0') AS grouped_by, {_SEGMENT_COLUMNS},
       count(DISTINCT customer_id) AS buyers, count(*) AS line_count, {money(VALUE_EXPR)} AS sales_value
FROM {DISTINCT_SALES} LEFT JOIN {latest_profiles(_SEGMENT_COLUMNS)} USING (customer_id)
GROUP BY CUBE ({_SEGMENT_COLUMNS}) HAVING line_count > 0
"""

BUYER_ACTIVITY_SQL = f"""
SELECT customer_id, (max(max(sales_timestamp::DATE)) OVER () - max(sales_timestamp::DATE))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, {money(VALUE_EXPR)} AS sales_value
FROM {DISTINCT_SALES} WHERE {all_not_null("customer_id, sales_timestamp")} GROUP BY customer_id
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY sales_value) - 1) // count(*) OVER ())::INT AS value_score
FROM ({BUYER_ACTIVITY_SQL})
"""

COHORT_RETENTION_SQL = f"""
WITH purchases AS (
    SELECT customer_id, sales_timestamp,
           date_trunc('month', min(sales_timestamp) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_load WHERE {all_not_null("customer_id, sales_timestamp")} AND quantity > 0
)
SELECT cohort_month, date_diff('month', cohort_month, sales_timestamp)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def _lines_with_customer(attributes: str) -> str:
    return f"""(
        SELECT l.*, dated, {attributes} FROM {DISTINCT_SALES} l
        LEFT JOIN (
            SELECT *, lead(dated, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY dated) AS replaced
            FROM (FROM {CUSTOMER_RECORDS} {greatest("customer_id, dated", f"is_stored, {attributes}")})
        ) r ON r.customer_id = l.customer_id AND sales_timestamp >= dated AND sales_timestamp < replaced
    )"""


SALES_POINT_IN_TIME_CUSTOMER_SQL = f"""
SELECT order_id, customer_id, product_id, product_sku, sales_timestamp, {VALUE_EXPR}::DECIMAL(20, 2) AS sales_value,
       account_status, customer_type, country, dated IS NOT NULL AS matched
FROM {_lines_with_customer("account_status, customer_type, country")}
"""

REGIONAL_SALES_RESTATEMENT_SQL = f"""
SELECT country, count(*) FILTER (NOT is_now) AS lines_then, {money("if(is_now, NULL, worth)")} AS value_then,
       count(*) FILTER (is_now) AS lines_now, {money("if(is_now, worth, NULL)")} AS value_now
FROM (
    SELECT country, false AS is_now, {VALUE_EXPR} AS worth FROM {_lines_with_customer("country")}
    UNION ALL
    SELECT country, true, {VALUE_EXPR} FROM {DISTINCT_SALES}
    LEFT JOIN (FROM {CUSTOMER_RECORDS} {greatest("customer_id", "dated, is_stored, country")}) USING (customer_id)
) GROUP BY country
"""

LATE_CHANGE_RESTATEMENTS_SQL = f"""
WITH points AS (
    SELECT customer_id, dated, is_stored, {TRACKED_COLUMNS}, min(known_on) AS known_on FROM {CUSTOMER_RECORDS}
    GROUP BY customer_id, dated, is_stored, {TRACKED_COLUMNS} {greatest("customer_id, dated", f"is_stored, {TRACKED_COLUMNS}")}
), spans AS (
    SELECT *, lead(dated, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY dated) AS replaced FROM (
        FROM points
        QUALIFY row({TRACKED_COLUMNS}) IS DISTINCT FROM lag(row({TRACKED_COLUMNS})) OVER (PARTITION BY customer_id ORDER BY dated)
    )
)
SELECT load_date AS reported_on, known_on AS corrected_on, count(DISTINCT customer_id) AS customers,
       count(*) AS line_count, {money(VALUE_EXPR)} AS sales_value
FROM {DISTINCT_SALES} JOIN spans USING (customer_id)
WHERE sales_timestamp >= dated AND sales_timestamp < replaced AND known_on > load_date GROUP BY ALL
"""

SALES_PRICE_CHECK_SQL = f"""
WITH prices AS (
    SELECT product_id, sku, created_time AS since, max(price) AS price,
           lead(created_time, 1, 'infinity') OVER (PARTITION BY product_id, sku ORDER BY created_time) AS replaced
    FROM (FROM dim_product UNION ALL BY NAME FROM product_load)
    WHERE {all_not_null("price, created_time")} GROUP BY product_id, sku, created_time
)
SELECT l.product_id, product_sku, count(*) FILTER (price IS NULL OR unit_price IS NULL) AS unpriced_lines,
       count(*) FILTER (unit_price = price) AS at_list, count(*) FILTER (unit_price < price) AS below_list,
       count(*) FILTER (unit_price > price) AS above_list,
       {money("quantity * (price::DECIMAL(20, 2) - unit_price)")} AS discount_value
FROM {DISTINCT_SALES} l
LEFT JOIN prices p
  ON p.product_id = l.product_id AND sku = product_sku AND sales_timestamp >= since AND sales_timestamp < replaced
WHERE {all_not_null("l.product_id, product_sku")} GROUP BY ALL
"""

PRICE_CHANGE_EFFECT_SQL = f"""
SELECT c.product_id, sku, changed_at, old_price, new_price,
       {units("if(sales_timestamp < changed_at, quantity, NULL)")} AS units_before,
       {units("if(sales_timestamp >= changed_at, quantity, NULL)")} AS units_after,
       {money(f"if(sales_timestamp < changed_at, {VALUE_EXPR}, NULL)")} AS value_before,
       {money(f"if(sales_timestamp >= changed_at, {VALUE_EXPR}, NULL)")} AS value_after
FROM (
    SELECT product_id, sku, created_time AS changed_at, price AS new_price,
           lag(price) OVER (PARTITION BY product_id, sku ORDER BY created_time) AS old_price
    FROM {PRICE_POINTS} QUALIFY old_price != new_price
) c
LEFT JOIN {DISTINCT_SALES} l ON l.product_id = c.product_id AND product_sku = sku
 AND sales_timestamp >= changed_at - INTERVAL 28 DAY AND sales_timestamp < changed_at + INTERVAL 28 DAY
GROUP BY ALL
"""

_BASKETS = f"""(
    SELECT DISTINCT order_id, product_id FROM sales_load WHERE {all_not_null("order_id, product_id")} AND quantity > 0
)"""

BASKET_PAIRS_SQL = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM {_BASKETS})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.support AS baskets_a, b.support AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.support * b.support) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE members AS MATERIALIZED {_BASKETS}, holders AS (
    SELECT order_id, [product_id] AS products FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id) FROM holders JOIN members USING (order_id)
    WHERE product_id > products[-1] QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 20
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets FROM holders WHERE len(products) > 1 GROUP BY ALL
"""
