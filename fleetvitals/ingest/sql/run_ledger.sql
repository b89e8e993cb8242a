-- uses: checked_exports
SELECT count(*) AS files_listed, count(*) - count(reason) AS files_stored, count(reason) AS files_set_aside,
       coalesce(sum(n_rows), 0)::BIGINT AS rows_read, rows_read AS rows_stored, rows_read AS rows_in_sections
FROM checked_exports
