SELECT
    column_name,
    raw_value,
    list_aggregate(regexp_extract_all(raw_value, '[0-9]'), 'string_agg', '') AS digits,
    source_system, source_file_name, source_record_number
FROM raw_provider UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (npi, tin))
WHERE length(digits) IS DISTINCT FROM if(column_name = 'npi', 10, 9)
