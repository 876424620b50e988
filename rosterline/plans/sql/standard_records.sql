-- Bronze records in standard form. A character is upper case unless it continues a word.
-- uses: bronze_records
SELECT
    * EXCLUDE (
        npi, tin, zip_code, phone, provider_first_name, provider_last_name, organization_name,
        address_line_1, address_line_2, city
    ),
    list_aggregate(regexp_extract_all(COLUMNS(['npi', 'tin']), '[0-9]'), 'string_agg', ''),
    array_to_string(regexp_extract_all(zip_code, '[0-9]')[:5], '') AS zip5,
    array_to_string(regexp_extract_all(phone, '[0-9]'), '') AS phone,
    array_to_string(list_transform(
        regexp_extract_all(
            trim(COLUMNS('^(provider_.*_name|organization_name|address_line_.|city)$'), ' '),
            '(?s)[\p{L}\p{Nd}]+|.'
        ),
        lambda run: if(regexp_matches(run, '[\p{L}\p{Nd}]'), upper(run[1]) || lower(run[2:]), run)
    ), '')
FROM bronze_records
