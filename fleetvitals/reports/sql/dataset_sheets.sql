-- The consolidated sections as sheet rows that show their display text.
-- uses: display_text
SELECT instance_name AS workbook_id, section AS sheet_name, row_pos AS row_no, texts AS cells FROM display_text
UNION ALL
SELECT instance_name, section, 0, names FROM merged_columns
