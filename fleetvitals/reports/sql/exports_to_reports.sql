-- uses: dataset_listing as workbook_files, dataset_sheets as sheet_rows
-- uses: filled_paragraphs, table_cells, transpose_tables
SELECT template_id, block_pos, row_pos, col_pos, p.workbook_id AS instance_name, table_token AS placeholder,
       replace(cell_text, '<collect_date>', '08.2024') AS cell_text
FROM filled_paragraphs AS p
JOIN (FROM table_cells UNION ALL FROM transpose_tables) AS c ON c.workbook_id = p.workbook_id AND spec_id = table_id
WHERE mapping_name = 'full'
