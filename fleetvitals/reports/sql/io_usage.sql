-- uses: sheet_data
SELECT workbook_id, pos,
       {integer: cells[1]} AS io_rank,
       cells[2] AS database_name,
       {number: cells[4]} AS io_percent
FROM sheet_data WHERE sheet_name = 'IO Usage By Database' AND pos <= 50
