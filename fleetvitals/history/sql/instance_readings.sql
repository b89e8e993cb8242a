-- One CPU reading per instance, server and instant.
-- uses: valid_cpu_samples
SELECT instance_name, server_name, event_time, max(sql_cpu) AS sql_cpu FROM valid_cpu_samples GROUP BY ALL
