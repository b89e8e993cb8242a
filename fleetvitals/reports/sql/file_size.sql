-- uses: sheet_data
SELECT workbook_id, pos,
       cells[1] AS file_name,
       cells[2] AS physical_name,
       {number: cells[3]} AS total_size_mb,
       {number: cells[4]} AS available_mb,
       {integer: cells[5]} AS file_no,
       cells[6] AS filegroup_name,
       {integer: cells[8]} AS growth
FROM sheet_data WHERE sheet_name = 'File Sizes and Space' AND pos <= 50
