-- uses: drawable_points
SELECT workbook_id, spec_id, row_number() OVER (chart ORDER BY pos) AS pos, title, label, slice_value,
       slice_value / sum(slice_value) OVER chart AS share
FROM drawable_points WHERE is_shown
WINDOW chart AS (PARTITION BY workbook_id, spec_id)
