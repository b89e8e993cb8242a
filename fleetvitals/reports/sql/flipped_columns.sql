-- The columns of every transposed table before any is dropped, each as its texts from the heading down.
-- uses: selections
WITH lines AS (
    SELECT workbook_id, sheet_name, row_no, cells FROM sheet_data
    UNION ALL
    SELECT workbook_id, sheet_name, 0, header FROM sheets
)
SELECT workbook_id, spec_id, row_no, n_rows,
       if(n_sheet_rows = 0, ['index'], []) || list_transform(places, lambda place: coalesce(cells[place], 'nan')) AS texts
FROM selections JOIN lines USING (workbook_id, sheet_name)
WHERE status = 'ok' AND flips
