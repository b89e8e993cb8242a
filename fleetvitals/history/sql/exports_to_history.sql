-- uses: export_records, export_lineage
WITH records AS (
    SELECT file_id AS source_file_id, record_no, instance_name, server_name, collected_at, title, header, cells,
           list_transform(header, lambda name: replace(lower(name), ' ', '_')) AS spelled
    FROM export_records JOIN export_lineage USING (file_id, instance_name) WHERE collected_at IS NOT NULL
)
SELECT source_file_id, record_no, 'cpu_samples' AS history_table, instance_name, server_name, collected_at,
       {clock: {spelled: 'event_time'}} AS event_time,
       TRY_CAST({integer: {column: 'SQL Server Process CPU Utilization'}} AS INTEGER) AS sql_cpu,
       TRY_CAST({integer: {column: 'System Idle Process'}} AS INTEGER) AS idle_cpu,
       TRY_CAST({integer: {column: 'Other Process CPU Utilization'}} AS INTEGER) AS other_cpu
FROM records ANTI JOIN cpu_samples USING (instance_name, server_name, collected_at)
WHERE title = 'CPU Utilization History'
UNION ALL BY NAME
SELECT source_file_id, record_no, 'query_stats' AS history_table, instance_name, server_name, collected_at,
       {spelled: 'database_name'} AS database_name, {column: 'Short Query Text'} AS query_text,
       {integer: {spelled: 'total_worker_time'}} AS total_worker_time,
       {integer: {spelled: 'avg_worker_time'}} AS avg_worker_time,
       {integer: {spelled: 'avg_elapsed_time'}} AS avg_elapsed_time,
       {integer: {spelled: 'avg_logical_reads'}} AS avg_logical_reads,
       {integer: {spelled: 'execution_count'}} AS execution_count,
       {integer: {spelled: 'has_missing_index'}} AS has_missing_index,
       {clock: {spelled: 'creation_time'}} AS creation_time
FROM records ANTI JOIN query_stats USING (instance_name, server_name, collected_at)
WHERE title = 'Top Worker Time Queries'
UNION ALL BY NAME
SELECT source_file_id, record_no, 'index_advice' AS history_table, instance_name, server_name, collected_at,
       {column: 'Database.Schema.Table'} AS table_path, {spelled: 'equality_columns'} AS equality_columns,
       {spelled: 'inequality_columns'} AS inequality_columns, {spelled: 'included_columns'} AS included_columns,
       {number: {spelled: 'index_advantage'}} AS index_advantage, {integer: {spelled: 'user_seeks'}} AS user_seeks,
       {number: {spelled: 'avg_total_user_cost'}} AS avg_total_user_cost,
       {number: {spelled: 'avg_user_impact'}} AS avg_user_impact, {clock: {spelled: 'last_user_seek'}} AS last_user_seek
FROM records ANTI JOIN index_advice USING (instance_name, server_name, collected_at)
WHERE title = 'Missing Indexes'
UNION ALL BY NAME
SELECT source_file_id, record_no, 'backup_sets' AS history_table, instance_name, server_name, collected_at,
       {spelled: 'database_name'} AS database_name, {spelled: 'recovery_model'} AS recovery_model,
       {integer: {column: 'Uncompressed Backup Size (MB)'}} AS uncompressed_mb,
       {integer: {column: 'Compressed Backup Size (MB)'}} AS compressed_mb,
       {boolean: {column: 'has_backup_checksums'}} AS has_checksums, {boolean: {spelled: 'is_copy_only'}} AS is_copy_only,
       {integer: {column: 'Backup Elapsed Time (sec)'}} AS elapsed_sec,
       {clock: {column: 'Backup Finish Date'}} AS finished_at, {spelled: 'backup_location'} AS backup_location
FROM records ANTI JOIN backup_sets USING (instance_name, server_name, collected_at)
WHERE title = 'Recent Full Backups'
UNION ALL BY NAME
SELECT source_file_id, record_no, 'file_io_stats' AS history_table, instance_name, server_name, collected_at,
       {spelled: 'database_name'} AS database_name, {integer: {column: 'file_id'}} AS file_no,
       {spelled: 'type_desc'} AS type_desc, {spelled: 'physical_name'} AS physical_name,
       {number: {column: 'Size on Disk (MB)'}} AS size_mb, {integer: {spelled: 'num_of_reads'}} AS num_of_reads,
       {integer: {spelled: 'num_of_writes'}} AS num_of_writes, {integer: {spelled: 'io_stall_read_ms'}} AS io_stall_read_ms,
       {integer: {spelled: 'io_stall_write_ms'}} AS io_stall_write_ms
FROM records ANTI JOIN file_io_stats USING (instance_name, server_name, collected_at)
WHERE title = 'IO Stats By File'
