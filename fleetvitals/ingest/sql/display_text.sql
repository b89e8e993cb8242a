-- uses: infer_types
WITH cells AS (
    SELECT instance_name, section, row_pos, generate_subscripts(cells, 1) AS col_pos, unnest(cells) AS cell
    FROM consolidate_exports WHERE row_pos > 0
), printed AS (
    SELECT *, {number: cell} AS number, abs(number)::VARCHAR AS shortest,
           replace(split_part(shortest, 'e', 1), '.', '') AS digits,
           TRY_CAST(split_part(shortest, 'e', 2) AS INTEGER) AS exponent
    FROM cells JOIN infer_types USING (instance_name, section, col_pos)
)
SELECT instance_name, section, row_pos,
       list(CASE WHEN cell IS NULL THEN 'nan'
                 WHEN col_type IN ('long', 'decimal') THEN {big_integer: cell}::VARCHAR
                 WHEN col_type = 'boolean' THEN if({boolean: cell}, 'True', 'False')
                 WHEN col_type = 'double' THEN if(number < 0, '-', '') || CASE
                     WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
                     WHEN exponent > 0 THEN rpad(digits, exponent + 1, '0') || '.0'
                     ELSE shortest END
                 ELSE cell END ORDER BY col_pos) AS texts
FROM printed GROUP BY ALL
