"""DuckDB reference queries for the parts of the model outputs that can be computed exactly."""

from starload.plans.sql import SALES_WITH_CATEGORY, greatest

_HOLDOUT = "if(md5(customer_id)[1] IN ('0', '1', '2'), 'test', 'train')"

KNOWN_CREDIT_SCORES_SQL = f"""
SELECT customer_id, if(credit_score BETWEEN 0 AND 800, {_HOLDOUT}, 'impute') AS role,
       if(credit_score BETWEEN 0 AND 800, credit_score, NULL) AS known_score
FROM customer_load WHERE customer_id IS NOT NULL {greatest("customer_id", "created_time, credit_score")}
"""

LAPSE_OUTCOMES_SQL = f"""
SELECT customer_id, {_HOLDOUT} AS role, max(sales_timestamp) < '2023-10-01' AS lapsed
FROM sales_load WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(sales_timestamp) < '2023-10-01'
"""

ACTUAL_DEMAND_SQL = f"""
WITH daily AS (
    SELECT category, sales_timestamp::DATE AS sales_date, count(*) AS n FROM {SALES_WITH_CATEGORY}
    WHERE category IS NOT NULL GROUP BY ALL
), ahead AS (
    SELECT category, sum(n) / 337 AS daily_mean, DATE '2023-12-04' + unnest(range(28))::INT AS sales_date
    FROM daily WHERE daily.sales_date BETWEEN '2023-01-01' AND '2023-12-03' GROUP BY category
)
SELECT category, sales_date, coalesce(n, 0) AS actual_lines, daily_mean
FROM ahead LEFT JOIN daily USING (category, sales_date)
"""
