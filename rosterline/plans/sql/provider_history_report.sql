-- uses: numbered_versions
SELECT
    version_id, npi, version_number, count(*) OVER (PARTITION BY npi) AS version_count,
    provider_display_name, address_line_1, phone, email, network_status, valid_from, valid_to,
    valid_to IS NULL AS is_open,
    (epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS days_in_force
FROM numbered_versions
ORDER BY npi, version_number
