-- uses: sheet_data
WITH checks AS (
    SELECT *, unnest(if({column: 'Recovery Model'} = 'FULL', ['full', 'log'], ['full'])) AS backup_kind
    FROM sheet_data WHERE sheet_name = 'Last Backup By Database'
)
SELECT workbook_id, row_no, backup_kind, {column: 'Database'} AS database_name,
       {clock: {column: if(backup_kind = 'full', 'Last Full Backup', 'Last Log Backup')}} AS last_backup,
       date_diff('second', last_backup, modified_at) AS age_seconds
FROM checks JOIN workbook_files USING (workbook_id)
WHERE last_backup IS NULL OR age_seconds > if(backup_kind = 'full', 7, 1) * 86400
