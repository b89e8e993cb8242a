-- uses: export_records
WITH located AS (
    SELECT *, list_transform(
        ['Database Name', 'Uncompressed Backup Size (MB)', 'Compression Ratio', 'is_copy_only', 'Backup Finish Date'],
        lambda name: list_position(header, name)) AS places
    FROM export_records WHERE section = 'Recent Full Backups'
), typed AS (
    SELECT *, cells[places[1]] AS database_name, {integer: cells[places[2]]} AS uncompressed_mb,
           {number: cells[places[3]]} AS compression_ratio, {boolean: cells[places[4]]} AS is_copy_only,
           {clock: cells[places[5]]} AS finished_at,
           [database_name IS NULL, uncompressed_mb IS NULL, compression_ratio IS NULL, is_copy_only IS NULL,
            finished_at IS NULL] AS is_null
    FROM located
)
SELECT file_id, record_no, instance_name, database_name, uncompressed_mb, compression_ratio, is_copy_only, finished_at,
       list_filter(['database_name', 'uncompressed_mb', 'compression_ratio', 'is_copy_only', 'finished_at'],
                   lambda name, i: places[i] IS NULL OR (is_null[i] AND cells[places[i]] IS NOT NULL)) AS faults
FROM typed
