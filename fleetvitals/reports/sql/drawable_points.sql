-- The rows that could be slices of each chart, were it not for its limit.
-- uses: selections
SELECT workbook_id, spec_id, title, pos, pos <= n_rows AS is_shown,
       cells[places[1]] AS label, {number: cells[places[2]]} AS slice_value
FROM selections JOIN sheet_data USING (workbook_id, sheet_name)
WHERE status = 'ok' AND spec_kind = 'chart'
  AND slice_value > 0 AND {has_text: label} AND lower(label) NOT IN ('nan', 'none')
