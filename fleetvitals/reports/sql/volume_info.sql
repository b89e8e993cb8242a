-- uses: sheet_data
WITH volumes AS (
    SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY row_no) AS volume_pos
    FROM sheet_data WHERE sheet_name = 'Volume Info' AND {has_text: cells[1]} AND NOT contains(lower(cells[1]), 'nan')
)
SELECT workbook_id, property_pos, volume_pos, header[property_pos + 1] AS property_name, cells[1] AS volume_name,
       coalesce(cells[property_pos + 1], 'nan') AS cell_text
FROM (SELECT *, unnest(range(1, least(6, len(header)))) AS property_pos FROM volumes)
