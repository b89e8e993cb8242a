-- The hosts that connect to each workbook's servers.
-- uses: sheet_data
SELECT DISTINCT workbook_id, {strip: {ascii_lower: {column: 'host_name'}}} AS host
FROM sheet_data WHERE sheet_name = 'Connection Counts by IP Address' AND host <> ''
