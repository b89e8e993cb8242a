-- uses: checked_exports
WITH layouts AS (
    SELECT section, header, count(*) AS n_files, count(DISTINCT instance_name) AS n_instances,
           first(header) OVER (PARTITION BY section ORDER BY count(*) DESC, min(file_id)) AS usual
    FROM checked_exports WHERE reason IS NULL GROUP BY section, header
)
SELECT section, header, n_files, n_instances, header = usual AS is_usual,
       list_filter(usual, lambda name: NOT list_contains(header, name)) AS missing_columns,
       list_filter(header, lambda name: NOT list_contains(usual, name)) AS extra_columns,
       list_filter(usual, lambda name: list_contains(header, name))
           <> list_filter(header, lambda name: list_contains(usual, name)) AS is_reordered
FROM layouts
