WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS content, length(content) AS n,
           list_transform([1, 9, 17, 25], lambda digit: ('0x' || substr(sha256('1:' || doc_id), digit, 8))::BIGINT) AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
           '<P>' || substr(content, 1, first_cut) AS marked_prefix,
           '<M>' || substr(content, first_cut + 1, second_cut - first_cut) AS marked_middle,
           '<S>' || substr(content, second_cut + 1) AS marked_suffix,
           CASE WHEN n = 0 OR regexp_matches(content, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, first_cut) AS prefix_chars,
       if(form = 'plain', NULL, second_cut - first_cut) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN marked_prefix || marked_suffix || marked_middle
                        WHEN 'spm' THEN marked_suffix || marked_prefix || marked_middle ELSE content END) AS output_sha256,
       sha256(content) AS restored_sha256
FROM cut
