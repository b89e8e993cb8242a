-- uses: filled_paragraphs
SELECT template_id, doc_region, block_pos, workbook_id, block_text, table_token, table_rows, charts
FROM filled_paragraphs WHERE mapping_name = 'full'
