-- The data rows of every sheet, numbered without gaps and cut to the sheet's width.
-- uses: sheets
SELECT workbook_id, sheet_name, header, row_no, cells[1:len(header)] AS cells,
       row_number() OVER (PARTITION BY workbook_id, sheet_name ORDER BY row_no) AS pos
FROM sheet_rows JOIN sheets USING (workbook_id, sheet_name) WHERE row_no > 0
