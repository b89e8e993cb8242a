-- uses: listed_backups, server_readings
WITH backups AS (
    SELECT server_name, database_name, finished_at, finished_at - to_seconds(max(elapsed_sec)) AS started_at
    FROM listed_backups WHERE elapsed_sec BETWEEN 1 AND 604800 GROUP BY 1, 2, 3
), during AS (
    SELECT * FROM backups JOIN server_readings USING (server_name) WHERE event_time >= started_at AND event_time < finished_at
), quiet AS (
    SELECT server_name, avg(sql_cpu) AS quiet_cpu
    FROM server_readings ANTI JOIN during USING (server_name, event_time) GROUP BY ALL
)
SELECT server_name, database_name, finished_at, count(*) AS n_readings, avg(sql_cpu) AS mean_cpu,
       max(sql_cpu) AS max_cpu, quiet_cpu
FROM during LEFT JOIN quiet USING (server_name) GROUP BY ALL
