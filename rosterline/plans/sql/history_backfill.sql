-- uses: states_after_batches
SELECT
    provider_sk, npi, tin, provider_id, provider_type, provider_display_name,
    provider_first_name, provider_last_name, organization_name, taxonomy_code, credential,
    gender, network_status, address_line_1, address_line_2, city, state, zip5, phone, email,
    source_system, source_ingested_at,
    md5(npi || '|' || seen_at) AS scd_id,
    seen_at AS valid_from,
    lead(seen_at) OVER (PARTITION BY npi ORDER BY seen_at) AS valid_to
FROM states_after_batches
WHERE opens_version
