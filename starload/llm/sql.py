"""Brute-force (all-pairs) DuckDB reference implementations of the corpus queries, limited to what SQL can express."""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id,
           strlen(payload) >= 100 AND page_id > min(page_id) OVER (PARTITION BY payload) AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
item_shingles AS (
    SELECT DISTINCT item_id, ' ' || array_to_string(words[start:start + 4], ' ') || ' ' AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM texts WHERE item_id IS NOT NULL)
    WHERE len(words) > 0
),
leaks AS (
    SELECT doc_id, item_id, count_if(contains(spaced, shingle)) / count(*) AS share
    FROM (SELECT doc_id, ' ' || array_to_string(words, ' ') || ' ' AS spaced FROM texts WHERE doc_id IS NOT NULL),
         item_shingles
    GROUP BY ALL HAVING 5 * count_if(contains(spaced, shingle)) >= 4 * count(*)
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, place,
           CASE WHEN [word, lead(word) OVER ahead] = ['cc', 'by'] THEN 'cc-by'
                ELSE CASE concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead)
                     WHEN 'general public license' THEN 'gpl' WHEN 'all rights reserved' THEN 'reserved' END
           END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

QUALITY_SIGNALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
repeated_windows AS (
    SELECT doc_id, place FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    )
    WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated_windows, range(8) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
