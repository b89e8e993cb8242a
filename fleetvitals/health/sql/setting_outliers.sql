-- uses: workbook_settings
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY setting_name, setting_value) AS n_same,
           count(DISTINCT workbook_id) OVER (PARTITION BY setting_name) AS n_workbooks
    FROM workbook_settings
)
SELECT workbook_id, setting_name, setting_value,
       first(setting_value) OVER (PARTITION BY setting_name ORDER BY n_same DESC, setting_value) AS usual_value,
       n_same, n_workbooks
FROM counted QUALIFY setting_value <> usual_value
