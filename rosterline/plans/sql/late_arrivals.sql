-- uses: logged_records
SELECT
    npi, bronze_record_key, source_system, source_file_name, source_record_number, batch_at,
    ingested_at,
    max(ingested_at) OVER (
        PARTITION BY npi ORDER BY batch_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS newest_known_at,
    (epoch_us(newest_known_at) - epoch_us(ingested_at)) / 3600e6 AS hours_behind
FROM logged_records
WHERE is_valid_record
QUALIFY ingested_at < newest_known_at
