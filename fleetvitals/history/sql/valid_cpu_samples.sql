-- The samples with a time and a possible percentage.
SELECT * FROM cpu_samples WHERE event_time IS NOT NULL AND sql_cpu BETWEEN 0 AND 100
