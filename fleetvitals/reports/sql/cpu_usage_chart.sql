-- uses: usage_slices
SELECT workbook_id, pos, 'Chart 1. CPU Usage by Database' AS title, label, slice_value, share
FROM usage_slices WHERE sheet_name = 'CPU Usage by Database'
