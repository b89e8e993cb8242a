-- The spreadsheets of the workbook folder.
SELECT * FROM workbook_files WHERE lower(file_name) LIKE '%.xlsx' AND file_name NOT LIKE '~$%'
