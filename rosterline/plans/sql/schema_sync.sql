SELECT
    NULL::VARCHAR AS provider_sk, npi, tin, provider_id, provider_type, provider_display_name,
    NULL::VARCHAR AS provider_first_name, NULL::VARCHAR AS provider_last_name,
    NULL::VARCHAR AS organization_name, taxonomy_code, NULL::VARCHAR AS credential,
    NULL::VARCHAR AS gender, network_status, address_line_1, NULL::VARCHAR AS address_line_2,
    city, state, zip5::VARCHAR AS zip5, phone, NULL::VARCHAR AS email,
    NULL::VARCHAR AS source_system, source_ingested_at
FROM stored_dimension
