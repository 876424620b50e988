-- uses: judged_records, surviving_records
SELECT
    own.bronze_record_key, own.source_system, own.source_file_name, own.source_record_number,
    own.npi, count(known.npi) AS candidates,
    if(candidates = 1, min(known.npi), NULL) AS suggested_npi
FROM judged_records AS own
LEFT JOIN (FROM surviving_records WHERE trim(provider_display_name, ' ') <> '') AS known
    USING (tin, zip5, provider_display_name)
WHERE length(own.npi) IS DISTINCT FROM 10
GROUP BY 1, 2, 3, 4, 5, own.precedence
