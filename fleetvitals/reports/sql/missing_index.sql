-- uses: sheet_data
SELECT workbook_id, pos,
       cells[3] AS table_path,
       cells[6] AS equality_columns,
       cells[7] AS inequality_columns,
       cells[8] AS included_columns,
       {integer: cells[10]} AS user_seeks
FROM sheet_data WHERE sheet_name = 'Missing Indexes' AND pos <= 50
