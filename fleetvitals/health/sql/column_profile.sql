-- uses: sheet_data
WITH names AS (SELECT DISTINCT workbook_id, sheet_name, unnest(header) AS col_name FROM sheets)
SELECT sheet_name, col_name, count(DISTINCT workbook_id) AS n_workbooks, count(row_no) AS n_cells,
       count(row_no) - count(cell) AS n_null, count(number) AS n_numbers, min(number) AS min_number,
       max(number) AS max_number, max(length(cell)) AS max_length
FROM (SELECT *, {column: col_name} AS cell, {number: cell} AS number
      FROM names LEFT JOIN sheet_data USING (workbook_id, sheet_name))
GROUP BY ALL
