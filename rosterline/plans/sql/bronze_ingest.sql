-- uses: bronze_records
SELECT
    provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
    provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city,
    state, zip_code, phone, email, network_status, source_system, source_file_name,
    source_record_number, ingested_at, bronze_record_key
FROM bronze_records
