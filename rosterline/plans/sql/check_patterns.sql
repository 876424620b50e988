-- uses: standard_records
SELECT * EXCLUDE (pattern) FROM (
    SELECT
        unnest(['state', 'zip5']) AS column_name,
        unnest([state, zip5]) AS bad_value,
        unnest(['[A-Z]{2}', '[0-9]{5}']) AS pattern,
        bronze_record_key, source_system, source_file_name, source_record_number
    FROM standard_records
)
WHERE NOT regexp_full_match(bad_value, pattern)
