-- Standard records with their verdict, their dimension columns and their place in the order in
-- which records compete; the least precedence wins.
-- uses: standard_records, key_parts
SELECT
    standard_records.*,
    md5(array_to_string(
        [coalesce(part, null_part) FOR part IN [npi, tin, provider_id]], '-'
    )) AS provider_sk,
    [rule.key FOR rule IN map_entries(MAP {
        'NPI_NULL': npi IS NULL,
        'NPI_NOT_10_DIGITS': length(npi) <> 10,
        'TIN_NULL': tin IS NULL,
        'TIN_NOT_9_DIGITS': length(tin) <> 9,
        'INVALID_PROVIDER_TYPE': provider_type NOT IN ('INDIVIDUAL', 'ORGANIZATION'),
        'INDIVIDUAL_NAME_MISSING':
            provider_type = 'INDIVIDUAL' AND provider_first_name || provider_last_name IS NULL,
        'ORGANIZATION_NAME_MISSING': provider_type = 'ORGANIZATION' AND organization_name IS NULL,
        'INVALID_STATE': regexp_full_match(state, '[A-Z]{2}') IS NOT TRUE,
        'INVALID_ZIP': length(zip5) IS DISTINCT FROM 5,
        'INVALID_EMAIL':
            NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        'INVALID_NETWORK_STATUS': network_status NOT IN ('ACTIVE', 'TERMINATED', 'PENDING')
    }) IF rule.value] AS reject_reasons,
    array_to_string(reject_reasons, '|') AS reject_reason_text,
    len(reject_reasons) = 0 AS is_valid_record,
    if(
        provider_type = 'INDIVIDUAL',
        provider_first_name || ' ' || provider_last_name,
        organization_name
    ) AS provider_display_name,
    ingested_at AS source_ingested_at,
    -- Inside a row value null is the greatest, so it comes first in descending order.
    row_number() OVER (ORDER BY (
        ingested_at, source_file_name, source_record_number, bronze_record_key,
        provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
        provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city,
        state, zip5, phone, email, network_status
    ) DESC, batch_at) AS precedence
FROM standard_records, key_parts
