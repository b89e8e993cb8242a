-- The paragraphs of every paired template, as written and with the run date.
-- uses: match_templates, substitute_text
SELECT template_id, doc_region, block_pos, workbook_id,
       string_agg(written.run_text, '' ORDER BY run_pos) AS original,
       string_agg(stamped.run_text, '' ORDER BY run_pos) AS dated
FROM template_runs AS written
JOIN substitute_text AS stamped USING (template_id, doc_region, block_pos, run_pos)
JOIN match_templates USING (template_id)
GROUP BY ALL
