-- uses: export_records
SELECT file_id, 0::BIGINT AS record_no, header AS cells FROM checked_exports WHERE reason IS NULL
UNION ALL
SELECT file_id, record_no, cells FROM export_records
