-- Every sheet with its header.
SELECT workbook_id, sheet_name, list_transform(cells, lambda cell: coalesce(cell, '')) AS header
FROM sheet_rows WHERE row_no = 0
