-- uses: logged_records, states_after_batches, history_backfill
WITH files AS (
    SELECT batch_at, batch_at = min(batch_at) OVER (PARTITION BY source_system, source_file_name)
        AS is_first
    FROM (SELECT DISTINCT source_system, source_file_name, batch_at FROM logged_records)
    WHERE source_system || source_file_name IS NOT NULL
)
SELECT
    batch AS batch_at,
    (SELECT count(*) FROM logged_records WHERE batch_at = batch) AS bronze_inserted,
    (SELECT count(*) FROM logged_records WHERE batch_at = batch AND NOT is_valid_record)
        AS rejects_inserted,
    (SELECT count(*) FROM states_after_batches WHERE seen_at = batch AND is_first)
        AS providers_inserted,
    (SELECT count(*) FROM states_after_batches WHERE seen_at = batch AND batch_at = batch
        AND NOT is_first) AS providers_updated,
    (SELECT count(*) FROM files WHERE batch_at = batch AND is_first) AS files_inserted,
    (SELECT count(*) FROM files WHERE batch_at = batch AND NOT is_first) AS files_updated,
    (SELECT count(*) FROM history_backfill WHERE valid_from = batch) AS versions_opened,
    (SELECT count(*) FROM history_backfill WHERE valid_to = batch) AS versions_closed
FROM (SELECT DISTINCT batch_at AS batch FROM raw_provider)
