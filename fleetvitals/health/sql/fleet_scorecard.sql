-- uses: workbooks, sheet_data
WITH measures AS (
    SELECT workbook_id, sheet_name,
           if(sheet_name = 'Volume Info', {number: {column: 'Space Free %'}}, NULL) AS free_pct,
           if(sheet_name = 'File Sizes and Space', {number: {column: 'Total Size in MB'}}, NULL) AS size_mb,
           if(sheet_name = 'Log Space Usage', {number: {column: 'Used Log Space %'}}, NULL) AS log_pct,
           if(sheet_name = 'IO Stats By File', {number: {column: 'io_stall_read_ms'}}, NULL) AS stall,
           if(sheet_name = 'IO Stats By File', {number: {column: 'num_of_reads'}}, NULL) AS n_reads,
           if(sheet_name = 'CPU Usage by Database', {number: {column: 'CPU Time (ms)'}}, NULL) AS cpu,
           {column: 'Database Name'} AS name
    FROM sheet_data
)
SELECT workbook_id, min(free_pct) AS min_free_pct, sum(size_mb) AS file_mb, max(log_pct) AS max_log_pct,
       sum(stall) FILTER (n_reads IS NOT NULL) / nullif(greatest(sum(n_reads) FILTER (stall IS NOT NULL), 0), 0)
           AS read_latency_ms,
       first(name ORDER BY cpu DESC, name) FILTER (cpu IS NOT NULL AND {has_text: name}) AS top_cpu_database,
       count(*) FILTER (sheet_name = 'Missing Indexes') AS n_missing_indexes
FROM workbooks LEFT JOIN measures USING (workbook_id)
GROUP BY workbook_id
