-- uses: workbook_settings, export_records
WITH exported AS (
    SELECT DISTINCT instance_name, {column: 'name'} AS setting_name, {integer: {column: 'value_in_use'}} AS setting_value
    FROM export_records WHERE section = 'Configuration Values' AND setting_name IS NOT NULL AND setting_value IS NOT NULL
), previous AS (
    SELECT instance_name, setting_name, list(setting_value ORDER BY setting_value) AS earlier
    FROM workbook_settings JOIN workbook_files USING (workbook_id)
    JOIN (SELECT DISTINCT instance_name FROM exported) ON file_name = instance_name || '_healthcheck_info.xlsx'
    GROUP BY ALL
), present AS (
    SELECT instance_name, setting_name, list(setting_value ORDER BY setting_value) AS later
    FROM exported SEMI JOIN previous USING (instance_name) GROUP BY ALL
)
SELECT instance_name, setting_name, coalesce(earlier, []) AS old_values, coalesce(later, []) AS new_values,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM previous FULL JOIN present USING (instance_name, setting_name)
WHERE earlier IS DISTINCT FROM later
