-- uses: sheet_data
SELECT workbook_id, pos,
       cells[1] AS database_name,
       cells[2] AS query_text,
       {integer: cells[3]} AS total_worker_time,
       {integer: cells[5]} AS avg_worker_time
FROM sheet_data WHERE sheet_name = 'Top Worker Time Queries' AND pos <= 50
