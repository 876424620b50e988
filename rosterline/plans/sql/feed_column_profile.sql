SELECT
    source_system,
    column_name,
    count(*) AS total_records,
    count(*) - count(value) AS null_values,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_values,
    count(*) FILTER (regexp_matches(value, '[^ ]') AND (value LIKE ' %' OR value LIKE '% '))
        AS padded_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM raw_provider UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
    provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city,
    state, zip_code, phone, email, network_status
))
GROUP BY ALL
