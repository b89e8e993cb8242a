-- Sound datasets hold all records of every current export. One with just a header has no data to check.
-- uses: files_after_changes as export_files, checked_exports, export_records
WITH cells AS (SELECT file_id, unnest(cells) AS cell FROM export_records)
SELECT instance_name, file_name, section, n_rows AS rows_found, coalesce(sum(length(cell)), 0)::BIGINT AS chars_found,
       NULL::VARCHAR AS fault
FROM checked_exports LEFT JOIN cells USING (file_id)
WHERE n_rows > 0 OR reason IS NOT NULL
GROUP BY instance_name, file_name, section, n_rows
