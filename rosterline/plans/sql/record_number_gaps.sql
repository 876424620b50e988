-- uses: bronze_records
SELECT
    source_system,
    source_file_name,
    lag(number, 1, 0) OVER (PARTITION BY source_system, source_file_name ORDER BY number) + 1
        AS gap_start,
    number - 1 AS gap_end,
    (number - gap_start)::BIGINT AS missing_records
FROM (
    SELECT DISTINCT source_system, source_file_name, source_record_number AS number
    FROM bronze_records
    WHERE source_system || source_file_name IS NOT NULL AND number > 0
)
QUALIFY missing_records > 0
