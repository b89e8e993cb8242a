-- uses: server_readings
WITH high AS (
    SELECT * FROM server_readings WHERE sql_cpu >= 80
), starts AS (
    SELECT server_name, event_time, event_time AS started_at FROM high
    QUALIFY count(*) OVER (PARTITION BY server_name ORDER BY event_time RANGE INTERVAL 120 SECOND PRECEDING) = 1
)
SELECT server_name, started_at, max(high.event_time) AS ended_at, count(*) AS n_readings, avg(sql_cpu) AS mean_cpu,
       max(sql_cpu) AS max_cpu
FROM high ASOF JOIN starts USING (server_name, event_time) GROUP BY ALL HAVING n_readings >= 5
