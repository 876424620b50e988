-- uses: judged_records
SELECT
    bronze_record_key, provider_id, npi, tin, provider_type, source_system, source_file_name,
    source_record_number, ingested_at, reject_reasons, reject_reason_text
FROM judged_records
WHERE NOT is_valid_record
