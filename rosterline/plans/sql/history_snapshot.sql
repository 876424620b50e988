-- uses: change_detection, provider_dimension
WITH opening AS (
    SELECT npi, TIMESTAMP '2026-04-01 06:00:00' AS taken_at
    FROM change_detection WHERE change IN ('new', 'changed')
)
SELECT
    npi, version_id AS stored_version_id,
    tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1, city,
    state, zip5, phone, email,
    provider_type, gender, address_line_2, valid_from, valid_to
FROM (
    SELECT * REPLACE (ifnull(valid_to, taken_at) AS valid_to)
    FROM stored_history LEFT JOIN opening USING (npi)
    UNION ALL BY NAME
    SELECT *, taken_at AS valid_from FROM provider_dimension JOIN opening USING (npi)
)
