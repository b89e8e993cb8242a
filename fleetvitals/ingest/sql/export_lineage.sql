-- uses: exports
WITH pieces AS (
    SELECT file_id, instance_name, file_name,
           unnest(regexp_extract(file_name, '(?s)^([^$]+)\$([^-]+)(?:-(.+))?-DQ-\d+-(.+)-(\d{18})\.csv$',
                                 ['host', 'service', 'db', 'title', 'stamp']))
    FROM exports
)
SELECT file_id, instance_name, host || '\' || service AS server_name, nullif(db, '') AS database_name, title,
       try_strptime(regexp_replace(stamp, '(....)(..)(..)(..)(..)(..).*', '\1-\2-\3 \4:\5:\6'),
                    '%Y-%m-%d %H:%M:%S') AS collected_at,
       row_number() OVER (PARTITION BY instance_name, server_name, db, title ORDER BY stamp DESC, file_name DESC) = 1
           AS is_latest
FROM pieces WHERE stamp <> ''
