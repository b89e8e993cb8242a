-- uses: filled_paragraphs, table_cells, transpose_tables
SELECT report_name, block_pos, table_token AS placeholder, row_pos, col_pos,
       replace(cell_text, '<collect_date>', '08.2024') AS cell_text
FROM (SELECT *, table_id AS spec_id FROM filled_paragraphs WHERE mapping_name = 'full')
JOIN match_templates USING (template_id, workbook_id)
JOIN (FROM table_cells UNION ALL FROM transpose_tables) USING (workbook_id, spec_id)
