-- What one fresh health check of the changed files would store.
-- uses: files_after_changes as export_files, dataset_listing as workbook_files, dataset_sheets as sheet_rows
-- uses: consolidate_exports, match_templates, place_tables, place_charts
SELECT 'dataset' AS output_kind, instance_name || '_healthcheck_info' AS output_name, instance_name,
       count(DISTINCT section) AS n_parts, count(cell) FILTER (row_pos > 0) AS n_cells,
       coalesce(sum(length(cell)) FILTER (row_pos > 0), 0)::BIGINT AS n_chars, 0::BIGINT AS n_slices
FROM (SELECT *, unnest(cells) AS cell FROM consolidate_exports) GROUP BY instance_name
UNION ALL
SELECT 'report', report_name, workbook_id,
       (SELECT count(DISTINCT (doc_region, block_pos)) FROM template_runs WHERE template_id = m.template_id),
       (SELECT count(*) FROM place_tables WHERE report_name = m.report_name),
       (SELECT coalesce(sum(length(cell_text)), 0)::BIGINT FROM place_tables WHERE report_name = m.report_name),
       (SELECT count(*) FROM place_charts WHERE report_name = m.report_name)
FROM match_templates AS m
