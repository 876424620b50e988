-- Stored versions with their number within the provider and their tracked values as a list.
SELECT *, row_number() OVER (PARTITION BY npi ORDER BY valid_from, version_id) AS version_number, [
    tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1, city,
    state, zip5, phone, email
] AS tracked
FROM stored_history
