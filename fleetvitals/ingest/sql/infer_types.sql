-- uses: consolidate_exports
WITH cells AS (
    SELECT instance_name, section, row_pos, generate_subscripts(cells, 1) AS col_pos, unnest(cells) AS cell
    FROM consolidate_exports
), kinds AS (
    SELECT instance_name, section, col_pos,
           min(cell) FILTER (row_pos = 0) AS col_name,
           count(cell) FILTER (row_pos > 0) AS n_values,
           count({integer: cell}) FILTER (row_pos > 0) AS n_long,
           count({big_integer: cell}) FILTER (row_pos > 0) AS n_decimal,
           count({number: cell}) FILTER (row_pos > 0) AS n_double,
           count({boolean: cell}) FILTER (row_pos > 0) AS n_boolean
    FROM cells GROUP BY ALL
)
SELECT instance_name, section, col_pos, col_name, n_values,
       CASE n_values WHEN 0 THEN 'empty' WHEN n_long THEN 'long' WHEN n_decimal THEN 'decimal'
            WHEN n_double THEN 'double' WHEN n_boolean THEN 'boolean' ELSE 'string' END AS col_type,
       CASE sum(n_values) OVER fleet WHEN 0 THEN 'empty' WHEN sum(n_long) OVER fleet THEN 'long'
            WHEN sum(n_decimal) OVER fleet THEN 'decimal' WHEN sum(n_double) OVER fleet THEN 'double'
            WHEN sum(n_boolean) OVER fleet THEN 'boolean' ELSE 'string' END AS fleet_type
FROM kinds
WINDOW fleet AS (PARTITION BY section, col_name)
