-- uses: client_hosts
WITH RECURSIVE links AS (
    SELECT DISTINCT a.workbook_id AS here, b.workbook_id AS there FROM client_hosts AS a JOIN client_hosts AS b USING (host)
), reach AS (
    SELECT workbook_id, workbook_id AS here FROM sheets WHERE sheet_name = 'Connection Counts by IP Address'
    UNION
    SELECT workbook_id, there FROM reach JOIN links USING (here)
), members AS (
    SELECT workbook_id, min(here) AS group_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT workbook_id) AS n_workbooks, count(DISTINCT host) AS n_clients
    FROM members LEFT JOIN client_hosts USING (workbook_id) GROUP BY ALL
)
SELECT workbook_id, group_id, n_workbooks, n_clients FROM members JOIN sizes USING (group_id)
