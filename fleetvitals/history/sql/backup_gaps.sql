-- uses: listed_backups
WITH gaps AS (
    SELECT server_name, database_name,
           lag(finished_at) OVER (PARTITION BY server_name, database_name ORDER BY finished_at) AS gap_start,
           finished_at AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT server_name, database_name, finished_at FROM listed_backups)
)
SELECT *, median(gap_seconds::DOUBLE) OVER (PARTITION BY server_name, database_name) AS usual_seconds
FROM gaps QUALIFY gap_seconds > 1.5 * usual_seconds
