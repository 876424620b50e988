-- uses: standard_records
SELECT
    unnest([entry.key FOR entry IN map_entries(MAP {
        'npi': npi, 'tin': tin, 'source_system': source_system,
        'source_file_name': source_file_name, 'source_record_number': source_record_number::VARCHAR
    }) IF entry.value IS NULL]) AS column_name,
    bronze_record_key, source_system, source_file_name, source_record_number, provider_id
FROM standard_records
