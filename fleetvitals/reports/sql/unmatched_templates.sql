-- uses: template_keywords, workbooks
SELECT template_id, file_name, keyword, if(keyword IS NULL, 'no_keyword', 'no_workbook') AS reason
FROM template_keywords
WHERE NOT EXISTS (SELECT 1 FROM workbooks AS w WHERE contains(w.file_name, keyword))
