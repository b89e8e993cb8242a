-- uses: latest_records
WITH records AS (
    SELECT *, title = 'Index Fragmentation' AS is_layout FROM latest_records
    WHERE title IN ('Index Fragmentation', 'Overall Index Usage - Writes') AND database_name IS NOT NULL
), indexes AS (
    SELECT instance_name, server_name, database_name,
           {column: if(is_layout, 'Object Name', 'ObjectName')} AS object_name, {integer: {column: 'index_id'}} AS index_no,
           max({number: {column: 'avg_fragmentation_in_percent'}}) FILTER (is_layout) AS fragmentation,
           max({integer: {column: 'page_count'}}) FILTER (is_layout) AS n_pages,
           max({integer: {column: 'Writes'}}) FILTER (NOT is_layout) AS n_writes,
           max({integer: {column: 'Total Reads'}}) FILTER (NOT is_layout) AS n_reads
    FROM records WHERE object_name IS NOT NULL AND index_no IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN index_no > 1 AND n_reads = 0 AND n_writes > 0 THEN 'drop'
               WHEN fragmentation >= 30 AND n_pages >= 1000 THEN 'rebuild' END AS advice
FROM indexes WHERE advice IS NOT NULL
