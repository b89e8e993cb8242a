-- uses: consolidate_exports
WITH compared AS (
    SELECT *, row_number() OVER (alike ORDER BY row_pos) AS copy_no, count(DISTINCT file_name) OVER alike AS n_sources
    FROM consolidate_exports WHERE row_pos > 0
    WINDOW alike AS (PARTITION BY instance_name, section, cells)
)
SELECT instance_name, section, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_distinct,
       max(copy_no) AS max_copies, count(*) FILTER (copy_no = 1 AND n_sources > 1) AS n_cross_file,
       count(*) FILTER (copy_no > 1 AND row_pos <= 50) AS n_wasted
FROM compared GROUP BY ALL
