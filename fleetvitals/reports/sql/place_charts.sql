-- uses: fleet_reports
SELECT report_name, block_pos, placeholder, pos, title, label, slice_value, share
FROM (SELECT *, unnest(charts) AS placeholder FROM fleet_reports)
JOIN match_templates USING (template_id, workbook_id)
JOIN (SELECT spec_id, placeholder FROM report_specs WHERE mapping_name = 'full') USING (placeholder)
JOIN chart_slices USING (workbook_id, spec_id)
