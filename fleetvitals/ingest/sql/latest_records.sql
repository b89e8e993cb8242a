-- The records of the latest export of each server or database and title.
-- uses: export_records, export_lineage
SELECT * FROM export_records JOIN export_lineage USING (file_id, instance_name) WHERE is_latest
