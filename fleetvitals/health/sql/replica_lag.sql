-- uses: sheet_data
WITH replicas AS (
    SELECT workbook_id, row_no, {column: 'AG Name'} AS group_name, {column: 'database_name'} AS database_name,
           {column: 'replica_server_name'} AS replica_name, {boolean: {column: 'is_primary_replica'}} AS is_primary,
           TRY_CAST({big_integer: {column: 'last_hardened_lsn'}} AS DECIMAL(37, 0)) AS lsn,
           {clock: {column: 'last_commit_time'}} AS committed_at
    FROM sheet_data WHERE sheet_name = 'AlwaysOn AG Status'
)
SELECT workbook_id, s.row_no, group_name, database_name, s.replica_name,
       max(p.lsn - s.lsn)::DECIMAL(38, 0) AS lsn_behind,
       max(date_diff('second', s.committed_at, p.committed_at)) AS seconds_behind
FROM replicas AS s LEFT JOIN (FROM replicas WHERE is_primary) AS p USING (workbook_id, group_name, database_name)
WHERE NOT s.is_primary GROUP BY ALL
