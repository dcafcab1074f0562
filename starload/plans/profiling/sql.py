"""DuckDB reference queries for the exact profiles and for the exact values that the sketches approximate."""

from starload.model.retail import FEEDS
from starload.plans.sql import FEED_COLUMNS, VALUE_CONDITIONS, all_not_null

FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS feed, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count, coalesce(max(n), 0) AS top_count,
           if({field.dtype.simpleString() == "string"}, count(*) FILTER (regexp_full_match(v::VARCHAR, ' *')), NULL)
               AS blank_count,
           if({field.dtype.simpleString() == "string"}, max(length(v::VARCHAR)), NULL)::INT AS max_length
    FROM (SELECT {field.name} AS v, count(v) OVER (PARTITION BY v) AS n FROM {feed.name})"""
    for feed in FEEDS
    for field in feed.fields
)

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, load_date, count(*) AS row_count, count(*) - count(delay) AS undated_rows,
           count(*) FILTER (created_time::DATE < previous_load) AS late_rows,
           list_sort(list(delay))[(count(delay) * 50 + 99) // 100] AS median_delay,
           list_sort(list(delay))[(count(delay) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
    FROM (SELECT *, (load_date - created_time::DATE)::INT AS delay FROM {feed})
    JOIN (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load FROM {feed} GROUP BY load_date)
      USING (load_date)
    GROUP BY load_date""" for feed in FEED_COLUMNS)

EXACT_BUYERS_BY_PERIOD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', sales_timestamp)::DATE AS period_start, count(*) AS row_count,
           count(DISTINCT customer_id) AS buyers
    FROM sales_load WHERE {all_not_null("customer_id, sales_timestamp")} GROUP BY period_start"""
    for grain in ("day", "month", "quarter", "year")
)

_SHUFFLE_KEYS = {
    "sales_load": ("customer_id", "product_id", "order_id"),
    "customer_load": ("customer_id", "email", "phone_number"),
}

APPROX_HOT_KEYS_SQL = " UNION ALL ".join(
    f"""(
    SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS key_value, count(*) AS rows_estimate,
           (sum(count(*)) OVER ())::BIGINT AS filled_rows
    FROM {feed} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY rows_estimate * 200 >= filled_rows)"""
    for feed, columns in _SHUFFLE_KEYS.items()
    for column in columns
)

_BINS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, load_date,
           CASE WHEN {column} IS NULL THEN '(null)' WHEN {condition} THEN '(invalid)'
                ELSE ({"credit_score // 81 * 81" if column == "credit_score" else column})::VARCHAR END AS bin
    FROM {feed}""" for feed, column, condition in VALUE_CONDITIONS)

FEED_VALUE_DRIFT_SQL = f"""
WITH cells AS (SELECT *, dense_rank() OVER (PARTITION BY feed ORDER BY load_date) AS step FROM ({_BINS})),
bins AS (
    SELECT feed, column_name, step + later AS compared, bin, max(load_date) FILTER (later = 0) AS load_date,
           count(*) FILTER (later = 0) AS n, count(*) FILTER (later = 1) AS n_before,
           sum(n) OVER mix AS total, sum(n_before) OVER mix AS total_before
    FROM (SELECT *, unnest([0, 1]) AS later FROM cells) GROUP BY feed, column_name, compared, bin
    WINDOW mix AS (PARTITION BY feed, column_name, compared)
)
SELECT feed, column_name, max(load_date) AS load_date, total::BIGINT AS row_count,
       sum(abs(shift)) / (2 * total * total_before) AS drift, first(bin ORDER BY abs(shift) DESC, bin) AS moved_most,
       first(shift ORDER BY abs(shift) DESC, bin) / (total * total_before) AS share_change
FROM (SELECT *, n * total_before - n_before * total AS shift FROM bins WHERE total > 0 AND total_before > 0)
GROUP BY feed, column_name, compared, total, total_before
"""
