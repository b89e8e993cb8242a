-- The true counts behind the estimates of distinct values.
-- uses: sheet_data
SELECT sheet_name, col_name, count(*) AS n_values, count(DISTINCT {column: col_name}) AS n_distinct
FROM (SELECT *, unnest(list_distinct(header)) AS col_name FROM sheet_data)
WHERE {column: col_name} IS NOT NULL GROUP BY ALL
