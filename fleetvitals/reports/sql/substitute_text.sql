WITH pieces AS (
    SELECT *, if(doc_region IN ('body', 'cell', 'footer'), string_split(run_text, '<collect_date>'), [run_text]) AS pieces
    FROM template_runs
)
SELECT template_id, doc_region, block_pos, run_pos,
       array_to_string(pieces, '08.2024') AS run_text, len(pieces) - 1 AS n_replaced
FROM pieces
