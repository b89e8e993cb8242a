-- uses: selections
SELECT workbook_id, spec_id, pos, cells[places[1]] AS label, coalesce({number: cells[places[2]]}, 0) AS slice_value,
       CASE WHEN slice_value <= 0 THEN 'not_positive'
            WHEN {has_text: label} AND lower(label) NOT IN ('nan', 'none') THEN 'drawn'
            ELSE 'no_label' END AS verdict
FROM selections JOIN sheet_data USING (workbook_id, sheet_name)
WHERE status = 'ok' AND spec_kind = 'chart' AND pos <= n_rows
