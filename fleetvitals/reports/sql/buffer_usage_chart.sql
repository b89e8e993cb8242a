-- uses: usage_slices
SELECT workbook_id, pos, 'Chart 3. Total Buffer Usage by Database' AS title, label, slice_value, share
FROM usage_slices WHERE sheet_name = 'Total Buffer Usage by Database'
