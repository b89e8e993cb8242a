-- uses: consolidate_exports
SELECT instance_name, section, file_name, min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
FROM consolidate_exports WHERE row_pos > 0 GROUP BY ALL
