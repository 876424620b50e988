-- uses: history_backfill
SELECT
    npi,
    tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1, city,
    state, zip5, phone, email,
    valid_from, valid_to
FROM history_backfill
