-- uses: judged_records
SELECT
    if(is_valid_record, 'accepted', 'rejected') AS route,
    bronze_record_key, provider_sk, npi, tin, source_system, source_file_name, source_record_number,
    ingested_at, nullif(reject_reason_text, '') AS reject_reason_text
FROM judged_records
