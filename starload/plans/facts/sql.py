"""DuckDB SQL equivalents of the fact jobs."""

from starload.plans.dimensions.sql import CUSTOMER_SCD2_LOAD_SQL
from starload.plans.sql import (
    COST_EXPR,
    DISTINCT_SALES,
    MARGIN_EXPR,
    SALES_COLUMNS,
    VALUE_EXPR,
    money,
    latest_products,
    latest_profiles,
    units,
)

# Line numbers are omitted because the order of lines within a delivery is unspecified.
UNNUMBERED_FACTS_SQL = f"""
SELECT sales_date_key, customer_id, product_id, product_sku, order_id, unit_price, unit_cost, quantity,
       {VALUE_EXPR}::DECIMAL(20, 2) AS sales_value, {COST_EXPR}::DECIMAL(20, 2) AS sales_cost, {MARGIN_EXPR}::DECIMAL(20, 2) AS margin,
       sales_timestamp, created_time, load_date::TIMESTAMP AS update_time, load_date
FROM {DISTINCT_SALES}
"""

DAILY_SUMMARY_UPSERT_SQL = f"""
SELECT sales_date_key, product_id, count(*) AS line_count, {units("quantity")} AS units, {money(VALUE_EXPR)} AS sales_value,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM {DISTINCT_SALES} GROUP BY ALL
"""

SALES_STAR_EXTRACT_SQL = f"""
SELECT sales_date_key, order_id, customer_id, product_id, product_sku, quantity,
       {VALUE_EXPR}::DECIMAL(20, 2) AS sales_value, {MARGIN_EXPR}::DECIMAL(20, 2) AS margin,
       quarter(d)::INT AS quarter, month(d)::INT AS month, isodow(d) > 5 AS is_weekend,
       product_category, brand_name, customer_band, income_level
FROM {DISTINCT_SALES}
LEFT JOIN (SELECT DATE '2023-01-01' + range::INT AS d FROM range(365)) ON sales_date_key = strftime(d, '%Y%m%d')::INT
LEFT JOIN {latest_products("product_category, brand_name")} USING (product_id, product_sku)
LEFT JOIN {latest_profiles("customer_band, income_level")} USING (customer_id)
"""

# Surrogate key values are unspecified, so each line's customer version is identified by its effective start date.
VERSIONS_OF_SALES_SQL = f"""
SELECT {SALES_COLUMNS}, (
    SELECT max(effective_start_date) FROM ({CUSTOMER_SCD2_LOAD_SQL}) v
    WHERE v.customer_id = l.customer_id AND effective_start_date <= l.sales_timestamp
) AS version_start
FROM {DISTINCT_SALES} l
"""
