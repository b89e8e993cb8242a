-- The statements that have a text, each with its fingerprint.
WITH masked AS (
    SELECT *, regexp_replace(regexp_replace(query_text, '''(?:[^'']|'''')*''?', '?', 'g'), '\b[0-9]+', '?', 'g') AS text
    FROM query_stats WHERE query_text IS NOT NULL
)
SELECT * EXCLUDE (text), trim(regexp_replace({ascii_lower: text}, '[ \t-\r]+', ' ', 'g'), ' ') AS fingerprint FROM masked
