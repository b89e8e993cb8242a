-- uses: export_records
SELECT instance_name, section, count(header) AS n_files, count(reason) AS n_quarantined, sum(n_rows)::BIGINT AS n_rows,
       coalesce(sum(file_values), 0)::BIGINT AS n_values,
       list_sort(list_distinct(flatten(list(coalesce(header, []))))) AS column_names, max(modified_at) AS newest_file
FROM checked_exports
LEFT JOIN (SELECT file_id, sum(list_count(cells)) AS file_values FROM export_records GROUP BY ALL) USING (file_id)
GROUP BY 1, 2
