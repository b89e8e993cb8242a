-- uses: flipped_columns
WITH kept AS (
    SELECT workbook_id, spec_id, texts[1:n_rows + 1] AS shown,
           row_number() OVER (PARTITION BY workbook_id, spec_id ORDER BY row_no) AS col_pos
    FROM flipped_columns WHERE {has_text: texts[1]} AND NOT contains(lower(texts[1]), 'nan')
)
SELECT workbook_id, spec_id, generate_subscripts(shown, 1) - 1 AS row_pos, col_pos, unnest(shown) AS cell_text FROM kept
