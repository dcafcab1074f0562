"""DuckDB SQL equivalents of the dimension jobs."""

from __future__ import annotations

from datetime import date

from starload.plans.sql import (
    CUSTOMER_RECORDS,
    PRICE_POINTS,
    PRODUCT_COLUMNS,
    PROFILE_COLUMNS,
    TRACKED_COLUMNS,
    change_hash,
    format_columns,
    all_not_null,
    greatest,
    with_address_columns,
)

# SQL cannot loop over the actual deliveries, so the query is unrolled over the business year's monthly delivery dates.
DELIVERY_DATES = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(1, 13)]

_VERSION_COLUMNS = f"customer_id, {TRACKED_COLUMNS}, created_time, update_time, effective_start_date, effective_end_date, is_active"
_HASH_EXPR = change_hash(f"customer_id, {TRACKED_COLUMNS}")
_HISTORY_WINDOW = "(PARTITION BY customer_id ORDER BY effective_start_date)"
_CHANGE_CONDITION = f"lag(row({TRACKED_COLUMNS})) OVER {_HISTORY_WINDOW} IS DISTINCT FROM row({TRACKED_COLUMNS})"


def merged_customers(target: str, source: str, load_time: date) -> str:
    """Build a subquery for the SCD2 merge of `source` into `target`, labelling each version with its `outcome`."""
    return f"""(
        WITH sent AS (
            SELECT customer_id, {TRACKED_COLUMNS}, created_time, TIMESTAMP '{load_time}' AS update_time,
                   created_time AS effective_start_date, false AS is_stored
            FROM {with_address_columns(source)} WHERE {all_not_null("customer_id, created_time")}
        ), marked AS (
            SELECT {_VERSION_COLUMNS}, true AS is_stored,
                   coalesce(effective_start_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM sent), false)
                       AS involved
            FROM {target}
        ), points AS (
            SELECT * REPLACE (min(created_time) OVER (PARTITION BY customer_id) AS created_time),
                   bool_or(is_stored) OVER (PARTITION BY customer_id) AS known
            FROM (FROM marked WHERE involved UNION ALL BY NAME FROM sent)
            {greatest("customer_id, effective_start_date", f"is_stored, {TRACKED_COLUMNS}, update_time, is_active")}
        ), chained AS (
            SELECT *, lead(effective_start_date) OVER {_HISTORY_WINDOW} AS ends
            FROM (FROM points QUALIFY is_stored OR {_CHANGE_CONDITION})
        )
        SELECT {_VERSION_COLUMNS}, if(is_active = 1, 'untouched', 'history') AS outcome FROM marked WHERE NOT involved
        UNION ALL
        SELECT customer_id, {TRACKED_COLUMNS}, created_time, update_time, effective_start_date, ends, (ends IS NULL)::INT,
               CASE WHEN NOT is_stored THEN if(known, 'new_version', 'new_key')
                    WHEN is_active = 1 THEN if(ends IS NULL, 'unchanged', 'expired')
                    ELSE if(ends IS NULL, 'reopened', 'history') END
        FROM chained
    )"""


def published_customers_sql(versions: str) -> str:
    return f"SELECT {_VERSION_COLUMNS}, {_HASH_EXPR} AS hash_key FROM {versions}"


def customers_by_delivery_ctes() -> str:
    """Build the CTEs `customers_1`, `customers_2`, ... holding the dimension state after each delivery."""
    ctes = ["customers_0 AS (FROM dim_customer)"]
    for index, load_date in enumerate(DELIVERY_DATES):
        source_sql = f"(FROM customer_load WHERE load_date = '{load_date}')"
        merged_sql = merged_customers(f"customers_{index}", source_sql, load_date)
        ctes.append(f"customers_{index + 1} AS MATERIALIZED {merged_sql}")
    return ", ".join(ctes)


def rebuild_history_sql(source: str) -> str:
    return f"""
        SELECT customer_id, {TRACKED_COLUMNS}, effective_start_date,
               lead(effective_start_date) OVER {_HISTORY_WINDOW} AS effective_end_date,
               (lead(effective_start_date) OVER {_HISTORY_WINDOW} IS NULL)::INT AS is_active
        FROM (
            FROM (
                FROM {source} WHERE {all_not_null("customer_id, effective_start_date")}
                {greatest("customer_id, effective_start_date", TRACKED_COLUMNS)}
            ) QUALIFY {_CHANGE_CONDITION}
        )"""


_MERGED_CUSTOMERS_SQL = merged_customers(
    "dim_customer", "customer_load", DELIVERY_DATES[-1]
)

CUSTOMER_SCD2_LOAD_SQL = published_customers_sql(_MERGED_CUSTOMERS_SQL)

SCD2_MERGE_OUTCOMES_SQL = f"""
SELECT customer_id, effective_start_date, effective_end_date, is_active, {_HASH_EXPR} AS hash_key, outcome FROM {_MERGED_CUSTOMERS_SQL}
"""

CUSTOMER_SCD2_BY_DELIVERY_SQL = f"WITH {customers_by_delivery_ctes()} {published_customers_sql(f'customers_{len(DELIVERY_DATES)}')}"

SCD2_HISTORY_REPAIR_SQL = rebuild_history_sql("dim_customer")

SCD2_CHANGE_PLAN_SQL = f"""
WITH active AS (
    SELECT customer_id, effective_start_date AS since, row({TRACKED_COLUMNS}) AS active_values FROM dim_customer
    WHERE is_active = 1 AND effective_start_date IS NOT NULL
    {greatest("customer_id", f"effective_start_date, {TRACKED_COLUMNS}")}
), known AS (
    SELECT customer_id, count(*) FILTER (is_active = 0 AND effective_end_date IS NOT NULL) AS closed
    FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY ALL
), sent AS (
    SELECT customer_id, count(*) AS n, bool_or(row({TRACKED_COLUMNS}) IS DISTINCT FROM active_values) AS differs,
           min(created_time) FILTER (row({TRACKED_COLUMNS}) IS DISTINCT FROM active_values AND created_time > since)
               AS expires_at
    FROM {with_address_columns()} LEFT JOIN active USING (customer_id) WHERE {all_not_null("customer_id, created_time")} GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN n IS NULL THEN 'untouched' WHEN closed IS NULL THEN 'new' WHEN since IS NULL THEN 'reopened'
            WHEN expires_at IS NOT NULL THEN 'changed' WHEN differs THEN 'backfill' ELSE 'unchanged' END AS action,
       expires_at, coalesce(n, 0) AS feed_rows, coalesce(closed, 0) AS history_rows
FROM known FULL JOIN sent USING (customer_id) LEFT JOIN active USING (customer_id)
"""

SCD2_INTEGRITY_CHECK_SQL = """
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_active = 1) AS active_rows,
       count(*) FILTER (starts IS NULL) AS undated_rows,
       count(*) FILTER (is_active != (ends IS NULL)::INT) AS flag_errors,
       count(*) FILTER (ends <= starts) AS empty_rows,
       count(*) FILTER (next_start IS NOT NULL AND (ends IS NULL OR ends > next_start)) AS overlap_count,
       count(*) FILTER (ends < next_start) AS gap_count
FROM (
    SELECT customer_id, is_active, effective_start_date AS starts, effective_end_date AS ends,
           lead(starts) OVER (PARTITION BY customer_id ORDER BY starts NULLS LAST, ends NULLS LAST) AS next_start
    FROM dim_customer WHERE customer_id IS NOT NULL
)
GROUP BY customer_id
HAVING active_rows != 1 OR undated_rows + flag_errors + empty_rows + overlap_count + gap_count > 0
"""

_PROFILE_ONLY = "customer_class, customer_band, credit_score, income_level, customer_occupation_category"

CURRENT_CUSTOMERS_SQL = f"""
SELECT * FROM (
    SELECT customer_id, {TRACKED_COLUMNS}, effective_start_date, count(*) OVER (PARTITION BY customer_id) AS active_rows
    FROM dim_customer WHERE is_active = 1 AND customer_id IS NOT NULL
    {greatest("customer_id", f"effective_start_date, {TRACKED_COLUMNS}")}
) LEFT JOIN (
    SELECT customer_id, {_PROFILE_ONLY} FROM dim_customer_profile {greatest("customer_id", _PROFILE_ONLY)}
) USING (customer_id)
"""

CUSTOMER_CHANGE_HASH_SQL = f"""
SELECT customer_id, created_time, load_date, city, state, country, zipcode, {_HASH_EXPR} AS change_hash FROM {with_address_columns()}
"""

_FIELD_CHANGES_TEMPLATE = """(
    SELECT customer_id, created_time AS changed_at, '{0}' AS field_name,
           lag({0}::VARCHAR) OVER history AS old_value, {0}::VARCHAR AS new_value
    FROM points WINDOW history AS (PARTITION BY customer_id ORDER BY created_time)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
)"""

CUSTOMER_FIELD_CHANGES_SQL = f"""
WITH points AS (
    FROM {with_address_columns()} WHERE {all_not_null("customer_id, created_time")} {greatest("customer_id, created_time", TRACKED_COLUMNS)}
)
{format_columns(_FIELD_CHANGES_TEMPLATE, TRACKED_COLUMNS, " UNION ALL ")}
"""

CUSTOMER_MONTH_END_COUNTS_SQL = f"""
SELECT month_end, customer_type, account_status, count(*) AS customers FROM (
    FROM (SELECT last_day(make_date(2023, range::INT, 1)) AS month_end FROM range(1, 13))
    JOIN {CUSTOMER_RECORDS} ON dated < month_end + 1
    {greatest("month_end, customer_id", "dated, is_stored, customer_type, account_status")}
) GROUP BY ALL
"""

INFERRED_CUSTOMER_MEMBERS_SQL = """
SELECT customer_id, min(load_date) AS inferred_on, resolved_on,
       count(*) FILTER (resolved_on IS NULL OR load_date < resolved_on) AS early_rows
FROM sales_load ANTI JOIN dim_customer USING (customer_id)
LEFT JOIN (SELECT customer_id, min(load_date) AS resolved_on FROM customer_load GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id, resolved_on HAVING resolved_on IS NULL OR resolved_on > inferred_on
"""

CUSTOMER_PROFILE_SCD1_LOAD_SQL = f"""
SELECT customer_id, {PROFILE_COLUMNS} FROM (FROM dim_customer_profile UNION ALL BY NAME FROM customer_load)
WHERE customer_id IS NOT NULL {greatest("customer_id", f"load_date, created_time, {PROFILE_COLUMNS}")}
"""

PROFILE_SNAPSHOT_PUBLISH_SQL = f"""
SELECT customer_id, {PROFILE_COLUMNS},
       count(*) FILTER (snapshot = 1) AS rows_before, count(*) FILTER (snapshot = 2) AS rows_after
FROM (
    SELECT *, 1 AS snapshot FROM dim_customer_profile
    UNION ALL SELECT *, 2 FROM dim_customer_profile ANTI JOIN customer_load USING (customer_id)
    UNION ALL (
        SELECT customer_id, {PROFILE_COLUMNS}, 2 FROM customer_load WHERE customer_id IS NOT NULL
        {greatest("customer_id", f"created_time, {PROFILE_COLUMNS}")}
    )
) GROUP BY ALL HAVING rows_before != rows_after
"""

_PRODUCT_SORT_COLUMNS = f"created_time, price, {PRODUCT_COLUMNS}"

PRODUCT_SCD3_LOAD_SQL = f"""
WITH held AS (
    SELECT *, true AS is_stored FROM dim_product WHERE {all_not_null("product_id, sku")}
    {greatest("product_id, sku", f"{_PRODUCT_SORT_COLUMNS}, update_time")}
), counting AS (
    SELECT {PRODUCT_COLUMNS}, TIMESTAMP '2024-01-01' AS update_time, false AS is_stored FROM product_load f
    WHERE {all_not_null("product_id, sku, price, created_time")} AND NOT EXISTS (
        FROM held h WHERE h.product_id = f.product_id AND h.sku = f.sku AND h.created_time >= f.created_time
    ) {greatest("product_id, sku, created_time", _PRODUCT_SORT_COLUMNS)}
), steps AS (
    SELECT *, row_number() OVER history AS step, lag(price) OVER history AS price_before
    FROM (FROM held UNION ALL BY NAME FROM counting)
    WINDOW history AS (PARTITION BY product_id, sku ORDER BY created_time NULLS FIRST)
), memory AS (
    SELECT product_id, sku, max(step) AS step, first([last_price]) FILTER (is_stored) AS stored_memory,
           arg_max([price_before], step) FILTER (step > 1 AND price IS DISTINCT FROM price_before) AS last_change
    FROM steps GROUP BY ALL
)
SELECT steps.* EXCLUDE (is_stored, step, price_before)
               REPLACE (coalesce(last_change, stored_memory, [last_price])[1] AS last_price),
       {change_hash("product_id, sku, price")} AS hash_key
FROM steps JOIN memory USING (product_id, sku, step)
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT product_id, sku, created_time AS valid_from, lead(created_time) OVER history AS valid_to, price,
       lag(price) OVER history AS previous_price
FROM (
    FROM {PRICE_POINTS}
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id, sku ORDER BY created_time)
) WINDOW history AS (PARTITION BY product_id, sku ORDER BY created_time)
"""

CALENDAR_DIMENSION_LOAD_SQL = """
WITH years AS (
    SELECT year(sales_timestamp) AS y FROM sales_load
    WHERE sales_date_key = strftime(sales_timestamp, '%Y%m%d')::INT
      AND sales_timestamp::DATE BETWEEN load_date - 1095 AND load_date
    UNION SELECT 2023
), days AS (
    SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, dayname(d) AS day_name, dayname(d)[:3] AS day_name_short,
       month(d)::INT AS month, monthname(d) AS month_name, monthname(d)[:3] AS month_name_short,
       quarter(d)::INT AS quarter, year(d)::INT AS year, isodow(d)::INT AS day_of_week, day(d)::INT AS day_of_month,
       row_number() OVER (PARTITION BY year(d), quarter(d) ORDER BY d)::INT AS day_of_quarter,
       dayofyear(d)::INT AS day_of_year,
       ((day(d) + 6) // 7)::INT AS week_of_month, ((dayofyear(d) + 6) // 7)::INT AS week_of_year,
       time_bucket(INTERVAL 1 WEEK, d) AS first_day_of_week, time_bucket(INTERVAL 1 WEEK, d) + 6 AS last_day_of_week,
       min(d) OVER in_month AS first_day_of_month, max(d) OVER in_month AS last_day_of_month,
       min(d) OVER in_quarter AS first_day_of_quarter, max(d) OVER in_quarter AS last_day_of_quarter,
       min(d) OVER in_year AS first_day_of_year, max(d) OVER in_year AS last_day_of_year,
       dayname(d) LIKE 'S%' AS is_weekend
FROM days
WINDOW in_month AS (PARTITION BY year(d), month(d)), in_quarter AS (PARTITION BY year(d), quarter(d)),
       in_year AS (PARTITION BY year(d))
"""
