-- The tree of files once every change notice is applied.
WITH versions AS (
    SELECT folder, file_name, modified_at, NULL AS change_id, file_bytes FROM export_files
    UNION ALL
    SELECT folder, file_name, changed_at, change_id, file_bytes FROM export_changes
), winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, change_id DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY folder, file_name) AS file_id, * EXCLUDE (change_id)
FROM winners WHERE file_bytes IS NOT NULL
