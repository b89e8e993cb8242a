-- uses: filled_paragraphs, table_cells, transpose_tables
WITH sizes AS (
    SELECT workbook_id, spec_id, count(*) AS size
    FROM (FROM table_cells UNION ALL BY NAME FROM transpose_tables UNION ALL BY NAME FROM chart_slices) GROUP BY ALL
), uses AS (
    SELECT m.template_id, spec_id, m.workbook_id, status, spec_kind, coalesce(size, 0) AS size,
           count(*) FILTER (if(spec_kind = 'chart', list_contains(charts, placeholder), table_id = spec_id)) AS n_placed,
           bool_or(contains(original, placeholder)) AS is_mentioned
    FROM match_templates AS m
    JOIN selections AS s USING (workbook_id)
    LEFT JOIN sizes USING (workbook_id, spec_id)
    LEFT JOIN filled_paragraphs AS p ON p.template_id = m.template_id AND p.mapping_name = 'custom' AND doc_region = 'body'
    WHERE s.mapping_name = 'custom' AND placeholder <> '<collect_date>'
    GROUP BY ALL
)
SELECT template_id, spec_id, workbook_id,
       CASE WHEN status <> 'ok' THEN status WHEN spec_kind = 'chart' AND size = 0 THEN 'empty_chart'
            WHEN n_placed > 0 THEN 'placed' WHEN is_mentioned THEN 'displaced' ELSE 'no_token' END AS outcome,
       n_placed, n_placed * size AS n_items
FROM uses
