-- uses: wait_times
WITH types AS (
    SELECT wait_type, sum(seconds) AS wait_seconds, count(*) AS n_workbooks, count(*) FILTER (place = 1) AS n_leading
    FROM (SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY round(seconds, 6) DESC, wait_type) AS place
          FROM wait_times)
    GROUP BY ALL
)
SELECT *, wait_seconds / sum(wait_seconds) OVER () AS share,
       sum(wait_seconds) OVER (ORDER BY round(wait_seconds, 6) DESC, wait_type) / sum(wait_seconds) OVER ()
           AS cumulative_share
FROM types
