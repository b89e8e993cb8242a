-- uses: latest_records
WITH sizes AS (
    SELECT instance_name, server_name, database_name, {column: 'Schema Name'} AS schema_name,
           {column: 'ObjectName'} AS table_name, max({integer: {column: 'RowCount'}}) AS row_count
    FROM latest_records
    WHERE title = 'Table Sizes' AND database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
    GROUP BY ALL HAVING row_count > 0
)
SELECT instance_name,
       row_number() OVER (PARTITION BY instance_name
                          ORDER BY row_count DESC, server_name, database_name, schema_name, table_name) AS size_rank,
       server_name, database_name, schema_name, table_name, row_count,
       row_count / sum(row_count) OVER (PARTITION BY instance_name) AS share
FROM sizes QUALIFY size_rank <= 10
