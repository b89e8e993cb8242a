-- The distinct integer values that each workbook holds for each setting.
-- uses: sheet_data
SELECT DISTINCT workbook_id, {column: 'name'} AS setting_name, {integer: {column: 'value_in_use'}} AS setting_value
FROM sheet_data WHERE sheet_name = 'Configuration Values' AND setting_name IS NOT NULL AND setting_value IS NOT NULL
