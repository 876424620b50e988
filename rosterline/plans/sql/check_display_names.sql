-- uses: surviving_records
SELECT
    npi, if(provider_display_name IS NULL, 'missing', 'blank') AS problem, provider_type,
    provider_display_name, source_system, source_file_name, source_record_number
FROM surviving_records
WHERE regexp_matches(provider_display_name, '[^ ]') IS NOT TRUE
