-- uses: logged_records, run_times
SELECT
    bronze_record_key, provider_id, npi, tin, provider_type, source_system, source_file_name,
    source_record_number, ingested_at, reject_reason_text,
    if(batch_at = second_run, second_run, first_run) AS rejected_at
FROM logged_records, run_times
WHERE NOT is_valid_record
