-- uses: logged_survivors, run_times
SELECT
    provider_sk, npi, tin, provider_id, provider_type, provider_display_name,
    provider_first_name, provider_last_name, organization_name, taxonomy_code, credential,
    gender, network_status, address_line_1, address_line_2, city, state, zip5, phone, email,
    source_system, source_ingested_at,
    batch_at AS silver_loaded_at,
    if(batch_at = second_run, second_run, first_run) AS gold_loaded_at
FROM logged_survivors, run_times
