-- uses: consolidate_exports
WITH stored AS (
    SELECT *, names AS header,
           list_filter(names, lambda name: name NOT IN (
               'File Name', 'Physical Name', 'Total Size in MB', 'Available Space In MB', 'file_id', 'Filegroup Name',
               'is_percent_growth', 'growth', 'is_default', 'is_read_only')) AS other_names
    FROM consolidate_exports JOIN merged_columns USING (instance_name, section)
    WHERE section = 'File Sizes and Space' AND row_pos > 0
)
SELECT instance_name, row_pos, file_name AS source_file, {column: 'File Name'} AS logical_name,
       {column: 'Physical Name'} AS physical_name, {number: {column: 'Total Size in MB'}} AS total_mb,
       {number: {column: 'Available Space In MB'}} AS available_mb, {integer: {column: 'file_id'}} AS file_no,
       {column: 'Filegroup Name'} AS filegroup_name, {boolean: {column: 'is_percent_growth'}} AS is_percent_growth,
       {integer: {column: 'growth'}} AS growth, {boolean: {column: 'is_default'}} AS is_default,
       {boolean: {column: 'is_read_only'}} AS is_read_only,
       other_names, list_transform(other_names, lambda name: {column: name}) AS other_cells
FROM stored
