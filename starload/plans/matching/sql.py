"""DuckDB reference queries for the matching jobs."""

from starload.plans.sql import fails

# DuckDB measures edit distance in bytes, so each pair of names is first re-encoded with one byte per character.
SIMILAR_CUSTOMER_PAIRS_SQL = """
WITH people AS (
    SELECT DISTINCT customer_id, dob, split_part(address, '|', 5) AS zipcode, lower(trim(name, ' ')) AS spelling
    FROM customer_load WHERE customer_id != '' AND zipcode != '' AND spelling != ''
), compared AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
           string_split(a.spelling, '') AS one, string_split(b.spelling, '') AS other,
           list_distinct(one || other) AS letters
    FROM people a JOIN people b USING (dob, zipcode) WHERE a.customer_id < b.customer_id
)
SELECT customer_a, customer_b, min(levenshtein(
           array_to_string([chr(list_position(letters, c)) FOR c IN one], ''),
           array_to_string([chr(list_position(letters, c)) FOR c IN other], '')
       ))::INT AS distance
FROM compared GROUP BY ALL HAVING distance <= 2
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT * FROM (
        SELECT customer_id,
               'email:' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   AS contact
        FROM customer_load
        UNION SELECT customer_id, 'phone:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customer_load
    ) WHERE customer_id IS NOT NULL AND NOT regexp_full_match(contact, 'email:(none@shop[.]example)?|phone:0*')
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM customer_load WHERE customer_id IS NOT NULL
    UNION
    SELECT b.customer_id, origin
    FROM reached JOIN contacts a USING (customer_id) JOIN contacts b USING (contact) WHERE origin < b.customer_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
"""

_VALID_VALUE_CONDITIONS = {
    "name": "trim(name, ' ') != ''",
    "email": "lower(trim(email, ' ')) NOT IN ('', 'none@shop.example')",
    "phone_number": "regexp_matches(phone_number, '[1-9]')",
    "dob": "dob != '1970-01-01'",
    "address": "trim(address, ' |') != ''",
}
_SURVIVORSHIP_EXPRS = ", ".join(
    f"first({name} ORDER BY bad, created_time DESC NULLS LAST, {name} DESC) FILTER ({condition}) AS {name}"
    for name, condition in _VALID_VALUE_CONDITIONS.items()
)

CUSTOMER_GOLDEN_RECORDS_SQL = f"""
SELECT cluster_id, cluster_size, count(*) AS source_rows, {_SURVIVORSHIP_EXPRS}
FROM (SELECT *, {fails("customer_load")} AS bad FROM customer_load)
JOIN ({CUSTOMER_IDENTITY_CLUSTERS_SQL}) USING (customer_id)
GROUP BY cluster_id, cluster_size
"""
