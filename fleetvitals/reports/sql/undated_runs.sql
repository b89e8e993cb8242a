-- The runs of all templates with a noncharacter where a run date will go.
SELECT * REPLACE (if(doc_region = 'header', run_text, replace(run_text, '<collect_date>', chr(1114111))) AS run_text)
FROM template_runs
