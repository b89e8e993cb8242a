-- The pairs of different workbooks in which a host of the first is a client of the second.
-- uses: client_hosts
WITH own_hosts AS (
    SELECT workbook_id, {strip: {ascii_lower: split_part({column: 'Server Name'}, '\', 1)}} AS host
    FROM sheet_data WHERE sheet_name = 'Version Info'
)
SELECT DISTINCT a.workbook_id AS dependent, b.workbook_id AS provider
FROM own_hosts AS a JOIN client_hosts AS b USING (host) WHERE dependent <> provider
