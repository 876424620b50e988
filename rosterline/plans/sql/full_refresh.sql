-- uses: judged_records, surviving_records, file_quality
SELECT unnest(names) AS table_name, row_count, distinct_keys
FROM (
    SELECT ['bronze', 'validated'], count(*), count(DISTINCT bronze_record_key) FROM judged_records
    UNION ALL
    SELECT ['rejects'], count(*), count(DISTINCT bronze_record_key)
    FROM judged_records WHERE NOT is_valid_record
    UNION ALL
    SELECT ['clean', 'dimension'], count(*), count(DISTINCT npi) FROM surviving_records
    UNION ALL
    SELECT ['file_quality'], count(*), count(DISTINCT provider_quality_key) FROM file_quality
) AS sizes(names, row_count, distinct_keys)
