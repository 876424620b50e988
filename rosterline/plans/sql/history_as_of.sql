SELECT DISTINCT ON (npi)
    npi, version_id,
    tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1, city,
    state, zip5, phone, email,
    valid_from, valid_to
FROM stored_history
WHERE valid_from <= '2025-07-01 06:00:00' AND ifnull(valid_to > '2025-07-01 06:00:00', true)
ORDER BY valid_from DESC, version_id DESC
