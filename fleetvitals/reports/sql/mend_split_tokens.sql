-- Cut each paragraph into tokens and single characters. Each goes to the run that holds its first character.
WITH runs AS (
    SELECT *, sum(length(run_text)) OVER (PARTITION BY template_id, doc_region, block_pos ORDER BY run_pos) AS run_end,
           run_end - length(run_text) AS run_start
    FROM template_runs
), cut AS (
    SELECT template_id, doc_region, block_pos,
           regexp_extract_all(string_agg(run_text, '' ORDER BY run_pos), '(?s)<[A-Za-z0-9_ ]+>|.') AS units
    FROM template_runs GROUP BY ALL
), units AS (
    SELECT *, sum(length(unit)) OVER (PARTITION BY template_id, doc_region, block_pos ORDER BY place) AS unit_end,
           unit_end - length(unit) AS unit_start
    FROM (SELECT * EXCLUDE (units), unnest(units) AS unit, generate_subscripts(units, 1) AS place FROM cut)
), mended AS (
    SELECT r.template_id, r.doc_region, r.block_pos, run_pos, coalesce(string_agg(unit, '' ORDER BY place), '') AS run_text,
           count(*) FILTER (unit_end > run_end) AS n_joined
    FROM runs AS r LEFT JOIN units AS u
      ON r.template_id = u.template_id AND r.doc_region = u.doc_region AND r.block_pos = u.block_pos
     AND run_start <= unit_start AND unit_start < run_end
    GROUP BY ALL
)
SELECT *, if(doc_region IN ('body', 'cell', 'footer'), replace(run_text, '<collect_date>', '08.2024'), run_text) AS dated_text
FROM mended
