-- The data records of readable exports, as wide as their header, with null for the null tokens.
-- uses: checked_exports
SELECT file_id, instance_name, section, file_name, header, record_no,
       list_transform(header, lambda name, i: if(fields[i] IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, fields[i])) AS cells
FROM checked_exports JOIN csv_records USING (file_id)
WHERE reason IS NULL AND record_no > 0
