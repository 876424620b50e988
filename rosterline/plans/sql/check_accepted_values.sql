SELECT 'provider_type' AS column_name, upper(provider_type) AS bad_value, count(*) AS n_records
FROM raw_provider WHERE bad_value NOT IN ('INDIVIDUAL', 'ORGANIZATION') GROUP BY ALL
UNION ALL
SELECT 'network_status', upper(network_status) AS bad_value, count(*)
FROM raw_provider WHERE bad_value NOT IN ('ACTIVE', 'TERMINATED', 'PENDING') GROUP BY ALL
