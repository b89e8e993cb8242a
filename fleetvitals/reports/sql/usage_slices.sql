-- The pie of every sheet's first ten rows, labelled by its second column and sized by its fourth.
-- uses: sheet_data
WITH points AS (
    SELECT workbook_id, sheet_name, row_no, cells[2] AS label, {number: cells[4]} AS slice_value
    FROM sheet_data WHERE pos <= 10 AND slice_value > 0 AND {has_text: label} AND lower(label) NOT IN ('nan', 'none')
)
SELECT *, row_number() OVER (chart ORDER BY row_no) AS pos, slice_value / sum(slice_value) OVER chart AS share
FROM points
WINDOW chart AS (PARTITION BY workbook_id, sheet_name)
