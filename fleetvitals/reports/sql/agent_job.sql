-- uses: sheet_data
SELECT workbook_id, pos,
       cells[1] AS job_name,
       cells[2] AS job_description,
       cells[3] AS job_owner,
       cells[4] AS date_created,
       {integer: cells[5]} AS job_enabled,
       {integer: cells[9]} AS schedule_enabled,
       {integer: cells[10]} AS next_run_date
FROM sheet_data WHERE sheet_name = 'SQL Server Agent Jobs' AND pos <= 50
