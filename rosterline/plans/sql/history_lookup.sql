-- uses: answered_lookups
SELECT
    lookup_id, npi, as_of, outcome, version_id, tin, provider_display_name, network_status,
    address_line_1, city, state, zip5
FROM answered_lookups
