-- uses: fleet_reports
WITH tokens AS (
    SELECT template_id, doc_region, block_pos, token, count(*) AS n_left
    FROM (SELECT *, unnest(regexp_extract_all(block_text, '<[A-Za-z0-9_ ]+>')) AS token FROM fleet_reports)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN token = '<collect_date>' THEN if(doc_region = 'header', 'wrong_region', 'split')
    WHEN token NOT IN (SELECT placeholder FROM report_specs WHERE mapping_name = 'full') THEN 'unknown'
    WHEN doc_region <> 'body' THEN 'wrong_region'
    WHEN EXISTS (SELECT 1 FROM (SELECT template_id, block_pos, unnest(charts) AS chart FROM fleet_reports) AS r
                 WHERE r.template_id = t.template_id AND chart = token AND r.block_pos <> t.block_pos) THEN 'repeated_chart'
    ELSE 'no_data' END AS cause
FROM tokens AS t
