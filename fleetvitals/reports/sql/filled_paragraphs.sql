-- The paragraphs of the mappings 'full' and 'custom' after tables, date and, one by one, the charts.
-- uses: paragraphs, chart_slices
WITH RECURSIVE tabled AS (
    SELECT p.*, min(spec_id) AS table_id, arg_min(placeholder, spec_id) AS table_token, arg_min(n_rows, spec_id) AS table_rows
    FROM (SELECT *, unnest(['full', 'custom']) AS mapping_name FROM paragraphs) AS p
    LEFT JOIN selections AS s ON s.workbook_id = p.workbook_id AND s.mapping_name = p.mapping_name AND status = 'ok'
         AND spec_kind = 'table' AND doc_region = 'body' AND contains(original, placeholder)
    GROUP BY ALL
), drawn AS (
    SELECT workbook_id, mapping_name, placeholder,
           row_number() OVER (PARTITION BY workbook_id, mapping_name ORDER BY spec_id) - 1 AS step
    FROM selections SEMI JOIN chart_slices USING (workbook_id, spec_id)
), charted AS (
    SELECT *, 0::BIGINT AS step, if(table_id IS NULL, dated, NULL) AS block_text, []::VARCHAR[] AS charts FROM tabled
    UNION ALL
    SELECT * EXCLUDE (placeholder, holds, receives) REPLACE (
               step + 1 AS step,
               if(receives, replace(block_text, placeholder, ''), block_text) AS block_text,
               if(receives, list_append(charts, placeholder), charts) AS charts)
    FROM (SELECT charted.*, placeholder, doc_region = 'body' AND contains(block_text, placeholder) AS holds,
                 holds AND block_pos = min(if(holds, block_pos, NULL)) OVER (PARTITION BY template_id, mapping_name)
                     AS receives
          FROM charted JOIN drawn USING (workbook_id, mapping_name, step))
)
SELECT * FROM charted QUALIFY step = max(step) OVER (PARTITION BY template_id, mapping_name)
