-- uses: merged_columns
SELECT instance_name, section, row_number() OVER (PARTITION BY instance_name ORDER BY min(file_name)) AS section_pos,
       count(*) AS n_files, sum(n_rows)::BIGINT AS n_rows, names AS column_names
FROM checked_exports JOIN merged_columns USING (instance_name, section)
WHERE reason IS NULL GROUP BY instance_name, section, names
