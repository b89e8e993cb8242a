-- uses: template_keywords, workbooks
SELECT template_id, keyword, arg_min(workbook_id, w.file_name) AS workbook_id, min(w.file_name) AS workbook_name,
       count(*) AS n_candidates, t.file_name AS report_name, stem || '_20240806_093000.docx' AS fallback_name
FROM template_keywords AS t JOIN workbooks AS w ON contains(w.file_name, keyword)
GROUP BY ALL
