-- uses: usage_slices
SELECT workbook_id, pos, 'Chart 2. IO Usage By Database' AS title, label, slice_value, share
FROM usage_slices WHERE sheet_name = 'IO Usage By Database'
