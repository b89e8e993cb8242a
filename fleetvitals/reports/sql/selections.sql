-- Every spec on every workbook, with the 1-based places of the columns it selects.
-- uses: workbooks, sheet_data
WITH items AS (
    SELECT workbook_id, unnest((SELECT list(spec_id) FROM report_specs)) AS spec_id FROM workbooks
), wanted AS (
    SELECT *, len(header) AS width, coalesce(n_data, 0) AS n_sheet_rows,
           spec_kind = 'table' AND coalesce(is_transposed, false) AS flips,
           CASE WHEN spec_kind = 'chart' THEN [coalesce(label_col, 0), coalesce(value_col, 1)]
                WHEN list_count(column_indexes) > 0 THEN list_filter(column_indexes, lambda i: i < len(header))
                ELSE range(len(header)) END AS indexes,
           if(spec_kind = 'chart', coalesce(top_n, 10), nullif(max_rows, 0)) AS row_limit
    FROM items JOIN report_specs USING (spec_id)
    LEFT JOIN sheets USING (workbook_id, sheet_name)
    LEFT JOIN (SELECT workbook_id, sheet_name, count(*) AS n_data FROM sheet_data GROUP BY ALL)
        USING (workbook_id, sheet_name)
)
SELECT workbook_id, spec_id, mapping_name, spec_kind, placeholder, sheet_name, header, flips, n_sheet_rows,
       coalesce(title, sheet_name) AS title,
       CASE WHEN sheet_name IS NULL THEN 'empty_spec'
            WHEN header IS NULL THEN 'no_sheet'
            WHEN list_min(indexes) < -width OR list_max(indexes) >= width OR (flips AND len(indexes) = 0) THEN 'bad_index'
            ELSE 'ok' END AS status,
       list_transform(indexes, lambda i: if(i < 0, i + width, i) + 1) AS places,
       if(flips, len(indexes) - sign(n_sheet_rows), n_sheet_rows) AS available,
       CASE WHEN row_limit IS NULL THEN available
            WHEN row_limit < 0 THEN greatest(available + row_limit, 0)
            ELSE least(available, row_limit) END AS n_rows
FROM wanted
