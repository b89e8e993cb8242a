-- uses: sheet_data
SELECT workbook_id, pos,
       {integer: cells[1]} AS cpu_rank,
       cells[2] AS database_name,
       {number: cells[4]} AS cpu_percent
FROM sheet_data WHERE sheet_name = 'CPU Usage by Database' AND pos <= 50
