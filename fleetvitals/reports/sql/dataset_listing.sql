-- The consolidated datasets as a listing of workbooks, identified by instance name.
-- uses: merged_columns
SELECT DISTINCT instance_name AS workbook_id, instance_name || '_healthcheck_info.xlsx' AS file_name FROM merged_columns
