-- uses: logged_records, run_times
SELECT
    bronze_record_key, source_system, provider_id, reject_reason_text, batch_at AS rejected_at,
    CASE
        WHEN source_system || provider_id IS NULL THEN 'untraceable'
        WHEN resolved_at IS NULL THEN 'open'
        ELSE 'resolved'
    END AS status,
    resolved_at,
    (epoch_us(ifnull(resolved_at, second_run)) - epoch_us(batch_at)) / 86400e6 AS days_open
FROM (
    SELECT *, (
        SELECT min(batch_at) FROM logged_records
        WHERE is_valid_record AND source_system = own.source_system
            AND provider_id = own.provider_id AND batch_at > own.batch_at
    ) AS resolved_at
    FROM logged_records AS own
    WHERE NOT is_valid_record
), run_times
