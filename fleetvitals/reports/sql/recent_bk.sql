-- uses: sheet_data
SELECT workbook_id, pos,
       cells[3] AS database_name,
       cells[4] AS recovery_model,
       {integer: cells[5]} AS uncompressed_mb,
       {integer: cells[6]} AS compressed_mb,
       cells[12] AS finish_date
FROM sheet_data WHERE sheet_name = 'Recent Full Backups' AND pos <= 50
