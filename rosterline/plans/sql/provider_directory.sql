-- uses: surviving_records
SELECT
    row_number() OVER (ORDER BY npi) AS position,
    npi, provider_display_name, address_line_1, phone, email, network_status
FROM surviving_records
ORDER BY npi
