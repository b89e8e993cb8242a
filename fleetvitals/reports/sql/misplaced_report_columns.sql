-- uses: resolve_specs
WITH chosen AS (
    SELECT workbook_id, spec_id, header, column_names
    FROM resolve_specs JOIN selections USING (workbook_id, spec_id, status) WHERE status = 'ok' AND mapping_name = 'full'
), usual AS (
    SELECT spec_id, column_names AS usual_names FROM chosen GROUP BY spec_id, column_names
    QUALIFY row_number() OVER (PARTITION BY spec_id ORDER BY count(*) DESC, min(workbook_id)) = 1
)
SELECT workbook_id, spec_id, col_pos, usual_names[col_pos] AS expected_name, column_names[col_pos] AS found_name,
       (list_position(header, expected_name) - 1)::BIGINT AS expected_index
FROM (SELECT *, unnest(generate_series(1, greatest(len(usual_names), len(column_names)))) AS col_pos
      FROM chosen JOIN usual USING (spec_id))
WHERE expected_name IS DISTINCT FROM found_name
