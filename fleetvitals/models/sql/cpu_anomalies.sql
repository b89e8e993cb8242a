-- uses: server_readings
WITH marked AS (
    SELECT r.*, event_time <= first_collection AS is_training
    FROM server_readings AS r
    JOIN (SELECT server_name, min(collected_at) AS first_collection FROM valid_cpu_samples GROUP BY ALL) USING (server_name)
), baselines AS (
    SELECT server_name, median(sql_cpu::DOUBLE) AS usual_cpu, greatest(1.4826 * mad(sql_cpu::DOUBLE), 1) AS spread
    FROM marked WHERE is_training GROUP BY ALL HAVING count(*) >= 30
)
SELECT server_name, event_time, sql_cpu, usual_cpu, spread, (sql_cpu - usual_cpu) / spread AS score
FROM marked JOIN baselines USING (server_name) WHERE NOT is_training AND score > 6
