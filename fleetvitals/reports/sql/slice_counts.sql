-- uses: drawable_points
SELECT workbook_id, spec_id, n_sheet_rows AS n_rows, count(pos) AS n_valid,
       count(*) FILTER (is_shown) AS n_slices, count(*) FILTER (is_shown) > 0 AS has_chart,
       coalesce(sum(slice_value) FILTER (is_shown), 0) / sum(slice_value) AS shown_share
FROM selections LEFT JOIN drawable_points USING (workbook_id, spec_id)
WHERE status = 'ok' AND spec_kind = 'chart'
GROUP BY 1, 2, 3
