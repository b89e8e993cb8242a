-- The positive seconds that each workbook waited for each wait type.
-- uses: sheet_data
SELECT workbook_id, wait_type, sum(seconds) AS seconds
FROM (SELECT workbook_id, {column: 'WaitType'} AS wait_type, {number: {column: 'Wait_Sec'}} AS seconds
      FROM sheet_data WHERE sheet_name = 'Top Waits')
WHERE seconds > 0 AND {has_text: wait_type} GROUP BY ALL
