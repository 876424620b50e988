-- uses: logged_records, logged_survivors
SELECT
    source_system,
    count(*) AS bronze_rows,
    count(*) AS validated_rows,
    count(*) FILTER (NOT is_valid_record) AS reject_rows,
    count(*) FILTER (survives) AS clean_rows,
    count(*) FILTER (survives) AS dimension_rows,
    count(source_system || source_file_name) AS quality_records,
    max(ingested_at) FILTER (survives) AS newest_source_ingested_at
FROM (
    SELECT *, precedence IN (SELECT precedence FROM logged_survivors) AS survives
    FROM logged_records
)
GROUP BY source_system
