-- Quality figures per file, once over all landed records and once over the logged ones.
-- uses: judged_records
SELECT
    only_logged,
    md5(source_system || '-' || source_file_name) AS provider_quality_key,
    source_system,
    source_file_name,
    count(*) AS total_records,
    count(*) FILTER (is_valid_record) AS accepted_records,
    total_records - accepted_records AS rejected_records,
    ((20000 * rejected_records + total_records) // (2 * total_records)) / 10000 AS reject_rate,
    min(batch_at) AS first_batch_at,
    max(batch_at) AS last_batch_at
FROM judged_records, (VALUES (true), (false)) AS scopes(only_logged)
WHERE provider_quality_key IS NOT NULL AND (is_logged OR NOT only_logged)
GROUP BY only_logged, source_system, source_file_name
