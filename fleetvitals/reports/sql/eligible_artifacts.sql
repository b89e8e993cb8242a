-- uses: match_templates
WITH files AS (
    SELECT 'template' AS kind, file_name, '%.docx' AS pattern,
           (SELECT count(*) FROM match_templates WHERE report_name = file_name) AS n_reports
    FROM template_files
    UNION ALL
    SELECT 'workbook', file_name, '%.xlsx', (SELECT count(*) FROM match_templates WHERE workbook_name = file_name)
    FROM workbook_files
)
SELECT kind, file_name,
       CASE WHEN file_name LIKE '~$%' THEN 'lock_file' WHEN lower(file_name) LIKE pattern THEN 'eligible'
            ELSE 'other_extension' END AS status,
       n_reports
FROM files
