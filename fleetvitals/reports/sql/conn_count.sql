-- uses: sheet_data
SELECT workbook_id, pos,
       cells[1] AS client_address,
       cells[2] AS program_name,
       cells[3] AS host_name,
       cells[4] AS login_name,
       {integer: cells[5]} AS connection_count
FROM sheet_data WHERE sheet_name = 'Connection Counts by IP Address' AND pos <= 50
