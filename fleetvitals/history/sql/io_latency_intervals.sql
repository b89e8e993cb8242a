WITH snapshots AS (
    SELECT server_name, database_name, file_no, collected_at, max(num_of_reads) AS r, max(num_of_writes) AS w,
           max(io_stall_read_ms) AS rs, max(io_stall_write_ms) AS ws
    FROM file_io_stats
    WHERE COLUMNS('database_name|file_no|num_of_|io_stall_') IS NOT NULL GROUP BY ALL
)
SELECT server_name, database_name, file_no, b.collected_at, a.collected_at AS previous_at,
       b.r < a.r OR b.w < a.w OR b.rs < a.rs OR b.ws < a.ws AS restarted,
       if(restarted, b.r, b.r - a.r) AS n_reads, if(restarted, b.w, b.w - a.w) AS n_writes,
       if(n_reads > 0, if(restarted, b.rs, b.rs - a.rs) / n_reads, NULL) AS read_latency_ms,
       if(n_writes > 0, if(restarted, b.ws, b.ws - a.ws) / n_writes, NULL) AS write_latency_ms
FROM (SELECT *, collected_at - INTERVAL 1 SECOND AS just_before FROM snapshots) AS b
ASOF JOIN (SELECT *, collected_at AS just_before FROM snapshots) AS a USING (server_name, database_name, file_no, just_before)
