-- uses: instance_readings
SELECT instance_name, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(DISTINCT server_name) AS n_servers,
       count(*) AS n_readings, avg(sql_cpu) AS mean_cpu, max(sql_cpu) AS max_cpu
FROM instance_readings GROUP BY ALL
