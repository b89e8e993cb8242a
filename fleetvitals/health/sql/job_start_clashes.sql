-- uses: sheet_data
WITH jobs AS (
    SELECT workbook_id, {column: 'Job Name'} AS job,
           {integer: {column: 'next_run_date'}} AS d, {integer: {column: 'next_run_time'}} AS t
    FROM sheet_data
    WHERE sheet_name = 'SQL Server Agent Jobs'
      AND {integer: {column: 'Job Enabled'}} = 1 AND {integer: {column: 'Sched Enabled'}} = 1
)
SELECT workbook_id,
       try_strptime(printf('%d-%d-%d %d:%d:%d', d // 10000, d // 100 % 100, d % 100, t // 10000, t // 100 % 100, t % 100),
                    '%Y-%m-%d %H:%M:%S') AS starts_at,
       count(DISTINCT job) AS n_jobs, min(job) AS first_job, max(job) AS last_job
FROM jobs WHERE d BETWEEN 10000000 AND 99999999 AND t >= 0 AND starts_at IS NOT NULL
GROUP BY ALL HAVING n_jobs > 1
