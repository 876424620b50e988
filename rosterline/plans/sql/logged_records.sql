-- The judged records of each lineage key's earliest batch.
-- uses: judged_records
SELECT * FROM judged_records WHERE is_logged
