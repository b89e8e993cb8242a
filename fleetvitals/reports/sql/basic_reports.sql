-- uses: paragraphs, selections
WITH RECURSIVE working AS (
    SELECT workbook_id, placeholder, n_rows, row_number() OVER (PARTITION BY workbook_id ORDER BY spec_id) - 1 AS step
    FROM selections WHERE mapping_name = 'basic' AND spec_kind = 'table' AND status = 'ok'
), steps AS (
    SELECT template_id, doc_region, block_pos, workbook_id, 0::BIGINT AS step, original AS text,
           NULL::VARCHAR AS inserted, NULL::BIGINT AS inserted_rows
    FROM paragraphs
    UNION ALL
    SELECT template_id, doc_region, block_pos, workbook_id, step + 1, replace(text, placeholder, ''),
           if(contains(text, placeholder), placeholder, NULL), n_rows
    FROM steps JOIN working USING (workbook_id, step) WHERE doc_region = 'body'
)
SELECT template_id, doc_region, block_pos, 0::BIGINT AS sub_pos, workbook_id, arg_max(text, step) AS block_text,
       NULL::VARCHAR AS table_token, NULL::BIGINT AS table_rows
FROM steps GROUP BY ALL
UNION ALL
SELECT template_id, doc_region, block_pos, row_number() OVER (PARTITION BY template_id, block_pos ORDER BY step DESC),
       workbook_id, NULL, inserted, inserted_rows
FROM steps WHERE inserted IS NOT NULL
