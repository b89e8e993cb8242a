-- uses: exports
SELECT file_id, instance_name, file_name,
       row_number() OVER (PARTITION BY instance_name ORDER BY file_name) AS file_pos, section
FROM exports
