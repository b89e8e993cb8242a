-- uses: undated_runs as substitute_text, filled_paragraphs, table_cells, transpose_tables
WITH chosen AS (
    SELECT min(template_id) FROM match_templates GROUP BY workbook_id ORDER BY count(*) DESC, workbook_id LIMIT 1
), current AS (
    SELECT *, template_id = (FROM chosen) AS rebuilt FROM filled_paragraphs WHERE mapping_name = if(rebuilt, 'custom', 'full')
), cells AS (
    SELECT workbook_id, spec_id AS table_id, count(*) AS n FROM (FROM table_cells UNION ALL FROM transpose_tables) GROUP BY ALL
), slices AS (
    SELECT template_id, doc_region, block_pos, count(*) AS n
    FROM (SELECT *, unnest(charts) AS placeholder FROM current)
    JOIN (FROM report_specs WHERE spec_kind = 'chart') USING (mapping_name, placeholder)
    JOIN chart_slices USING (workbook_id, spec_id)
    GROUP BY ALL
)
SELECT template_id, doc_region, block_pos, workbook_id,
       replace(block_text, chr(1114111), if(rebuilt, '09.2024', '08.2024')) AS block_text, table_token, table_rows, charts,
       coalesce(cells.n, 0) AS n_cells, coalesce(slices.n, 0) AS n_slices, rebuilt
FROM current LEFT JOIN cells USING (workbook_id, table_id) LEFT JOIN slices USING (template_id, doc_region, block_pos)
