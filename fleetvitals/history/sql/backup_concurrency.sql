-- uses: listed_backups
WITH backups AS (
    SELECT instance_name, server_name, database_name, finished_at, finished_at - to_seconds(max(elapsed_sec)) AS started_at
    FROM listed_backups WHERE elapsed_sec BETWEEN 1 AND 604800 GROUP BY 1, 2, 3, 4
), periods AS (
    SELECT instance_name, instant, count(*) FILTER (change = 1) AS n_started, sum(sum(change)) OVER in_order AS running,
           date_diff('second', instant, lead(instant) OVER in_order) AS seconds
    FROM (SELECT instance_name, unnest([started_at, finished_at]) AS instant, unnest([1, -1]) AS change FROM backups)
    GROUP BY instance_name, instant
    WINDOW in_order AS (PARTITION BY instance_name ORDER BY instant)
)
SELECT instance_name, sum(n_started)::BIGINT AS n_backups, max(running)::BIGINT AS peak_running,
       first(instant ORDER BY running DESC, instant) AS peak_at,
       sum(if(running >= 1, seconds, 0))::BIGINT AS busy_seconds, sum(if(running >= 2, seconds, 0))::BIGINT AS overlap_seconds
FROM periods GROUP BY ALL
