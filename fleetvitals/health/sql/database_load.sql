-- uses: sheet_data
WITH measures (sheet_name, kind, measure) AS (
    VALUES ('CPU Usage by Database', 'cpu', 'CPU Time (ms)'), ('IO Usage By Database', 'io', 'Total I/O (MB)'),
           ('Total Buffer Usage by Database', 'buffer', 'Cached Size (MB)')
), amounts AS (
    SELECT workbook_id, kind, {column: 'Database Name'} AS database_name, {number: {column: measure}} AS amount
    FROM sheet_data JOIN measures USING (sheet_name) WHERE amount >= 0 AND {has_text: database_name}
), shares AS (
    SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY workbook_id, kind), 0) AS share FROM amounts
)
SELECT workbook_id, database_name, sum(share) FILTER (kind = 'cpu') AS cpu_share,
       sum(share) FILTER (kind = 'io') AS io_share, sum(share) FILTER (kind = 'buffer') AS buffer_share
FROM shares GROUP BY ALL
