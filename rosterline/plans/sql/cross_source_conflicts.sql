-- uses: judged_records, surviving_records
WITH
opinions AS (
    FROM (
        SELECT DISTINCT ON (npi, source_system) * FROM judged_records
        WHERE is_valid_record AND source_system IS NOT NULL ORDER BY precedence
    ) UNPIVOT (value FOR attribute IN (tin, network_status, address_line_1, zip5, phone, email))
),
published AS (
    FROM surviving_records UNPIVOT INCLUDE NULLS
        (published_value FOR attribute IN (tin, network_status, address_line_1, zip5, phone, email))
)
SELECT
    npi, attribute, count(*) AS reporting_systems, count(DISTINCT value) AS distinct_values,
    published_value, count(*) FILTER (value = published_value) AS agreeing_systems
FROM opinions JOIN published USING (npi, attribute)
WHERE value <> ''
GROUP BY ALL
HAVING distinct_values > 1
