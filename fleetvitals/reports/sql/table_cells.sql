-- uses: selections
WITH lines AS (
    SELECT workbook_id, sheet_name, pos, cells FROM sheet_data
    UNION ALL
    SELECT workbook_id, sheet_name, 0, header FROM sheets
)
SELECT workbook_id, spec_id, pos AS row_pos, generate_subscripts(places, 1) AS col_pos,
       coalesce(cells[unnest(places)], 'nan') AS cell_text
FROM selections JOIN lines USING (workbook_id, sheet_name)
WHERE status = 'ok' AND spec_kind = 'table' AND NOT flips AND pos <= n_rows
