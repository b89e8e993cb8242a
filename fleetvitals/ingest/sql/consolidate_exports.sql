-- uses: merged_columns, export_records
SELECT instance_name, section, 0::BIGINT AS row_pos, NULL::VARCHAR AS file_name, names AS cells FROM merged_columns
UNION ALL
SELECT instance_name, section,
       row_number() OVER (PARTITION BY instance_name, section ORDER BY file_name, record_no),
       file_name, list_transform(names, lambda name: cells[list_position(header, name)])
FROM export_records JOIN merged_columns USING (instance_name, section)
