-- uses: checked_exports
SELECT CASE WHEN instance_name IS NULL THEN 'fleet' WHEN section IS NULL THEN 'instance'
            WHEN file_name IS NULL THEN 'section' ELSE 'file' END AS grain,
       instance_name, section, file_name,
       count(*) AS n_files, count(reason) AS n_unreadable, sum(n_rows)::BIGINT AS n_rows
FROM checked_exports GROUP BY ROLLUP (instance_name, section, file_name)
