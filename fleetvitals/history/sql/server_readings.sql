-- One CPU reading per server and instant.
-- uses: valid_cpu_samples
SELECT server_name, event_time, max(sql_cpu) AS sql_cpu FROM valid_cpu_samples GROUP BY ALL
