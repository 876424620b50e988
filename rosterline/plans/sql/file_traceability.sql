-- uses: bronze_records
SELECT
    source_file_name, count(*) AS raw_records, count(DISTINCT source_system) AS source_systems,
    count(DISTINCT batch_at) AS batches,
    min(batch_at) AS first_batch_at, max(batch_at) AS last_batch_at
FROM bronze_records
WHERE is_logged
GROUP BY ALL
ORDER BY source_file_name NULLS FIRST
