-- uses: logged_survivors
SELECT
    provider_sk, provider_id, npi, tin, provider_first_name, provider_last_name,
    organization_name, provider_type, taxonomy_code, credential, gender, address_line_1,
    address_line_2, city, state, zip5, phone, email, network_status, source_system,
    source_file_name, source_record_number, ingested_at, bronze_record_key,
    batch_at AS silver_loaded_at
FROM logged_survivors
