-- How much a compaction rewrites does not show in the rows.
-- uses: compact_datasets
SELECT * FROM compact_datasets
