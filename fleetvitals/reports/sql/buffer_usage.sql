-- uses: sheet_data
SELECT workbook_id, pos,
       {integer: cells[1]} AS buffer_rank,
       cells[2] AS database_name,
       {number: cells[4]} AS buffer_percent
FROM sheet_data WHERE sheet_name = 'Total Buffer Usage by Database' AND pos <= 50
