-- uses: checked_exports, required_sections
WITH counts AS (
    SELECT instance_name, section, count(file_id) AS n_files, count(reason) AS n_unreadable,
           coalesce(sum(n_rows), 0)::BIGINT AS n_rows
    FROM (SELECT DISTINCT instance_name, unnest((SELECT list(section) FROM required_sections)) AS section FROM exports)
    LEFT JOIN checked_exports USING (instance_name, section)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_files = 0 THEN 'missing' WHEN n_unreadable = n_files THEN 'unreadable'
               WHEN n_unreadable > 0 THEN 'partial' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM counts
