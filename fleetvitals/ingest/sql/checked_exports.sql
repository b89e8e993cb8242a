-- Every export with the reason it is unreadable, or else its column names and number of rows.
-- uses: exports, csv_records
WITH names AS (
    SELECT file_id, list_transform(fields, lambda f, i: if(f = '', 'Unnamed: ' || (i - 1), f)) AS names
    FROM csv_records WHERE record_no = 0
), repeats AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY place) - 1 AS repeat_no
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM names)
), headers AS (
    SELECT file_id, list(if(repeat_no = 0, name, free[repeat_no]) ORDER BY place) AS header
    FROM (SELECT *, list_filter(list_transform(range(1, if(repeat_no = 0, 1, len(names) + 1)), lambda n: name || '.' || n),
                                lambda candidate: NOT list_contains(names, candidate)) AS free FROM repeats)
    GROUP BY file_id
), findings AS (
    SELECT file_id, header, max(record_no) AS n_records, bool_or(is_open) AS is_open,
           min(record_no) FILTER (len(fields) > len(header)) AS first_long
    FROM csv_records JOIN headers USING (file_id) GROUP BY ALL
)
SELECT file_id, instance_name, section, file_name, modified_at, octet_length(file_bytes) AS n_bytes,
       CASE WHEN try(decode(file_bytes)) IS NULL THEN 'encoding'
            WHEN findings.header IS NULL THEN 'empty'
            WHEN is_open THEN 'open_quote'
            WHEN first_long IS NOT NULL THEN 'long_record' END AS reason,
       if(reason = 'long_record', first_long, NULL) AS first_bad_record,
       if(reason IS NULL, findings.header, NULL) AS header,
       if(reason IS NULL, n_records, 0) AS n_rows
FROM exports LEFT JOIN findings USING (file_id)
