-- The unquoted fields of every record in every UTF-8 export, readable or not. Record 0 is the header.
-- uses: exports
WITH texts AS (
    SELECT file_id, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') || chr(10) AS text,
           '("(?:[^"]|"")*"?[^,\r\n]*|[^,\r\n]*)(,|\r|\n|$)' AS field_and_end
    FROM exports
), tokens AS (
    SELECT file_id, unnest(raws) AS raw, unnest(ends) AS ended_by, generate_subscripts(raws, 1) AS token_no
    FROM (SELECT file_id, regexp_extract_all(text, field_and_end, 1) AS raws,
                 regexp_extract_all(text, field_and_end, 2) AS ends FROM texts)
), fields AS (
    SELECT *,
           count(*) FILTER (ended_by <> ',') OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no,
           regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"?(.*)', ['inside', 'rest']) AS quoted
    FROM tokens
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
       list(if(raw LIKE '"%', replace(quoted.inside, '""', '"') || quoted.rest, raw) ORDER BY token_no) AS fields,
       bool_or(regexp_full_match(raw, '"(?:[^"]|"")*')) AS is_open
FROM fields
GROUP BY file_id, line_no
HAVING count(*) > 1 OR NOT regexp_full_match(min(raw), '[ \t]*')
