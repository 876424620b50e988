-- Every table is taken apart into cells, and each check looks at the cells of its column.
-- uses: judged_records, surviving_records, file_quality
WITH
listed(table_name, column_name, check_names) AS (VALUES
    ('bronze', 'bronze_record_key', ['unique', 'not_null']),
    ('bronze', 'source_system', ['not_null']),
    ('bronze', 'source_file_name', ['not_null']),
    ('bronze', 'source_record_number', ['not_null']),
    ('validated', 'bronze_record_key', ['unique', 'not_null']),
    ('validated', 'provider_sk', ['not_null']),
    ('clean', 'provider_sk', ['unique', 'not_null']),
    ('clean', 'npi,tin', ['unique']),
    ('clean', 'npi', ['not_null', 'format']),
    ('clean', 'tin', ['not_null', 'format']),
    ('clean', 'provider_type', ['accepted_values']),
    ('clean', 'network_status', ['accepted_values']),
    ('clean', 'state', ['format']),
    ('clean', 'zip5', ['format']),
    ('rejects', 'bronze_record_key', ['unique', 'not_null']),
    ('rejects', 'reject_reason_text', ['not_null']),
    ('dimension', 'provider_sk', ['unique', 'not_null']),
    ('dimension', 'npi', ['unique', 'not_null', 'format', 'unique_active']),
    ('dimension', 'tin', ['not_null', 'format']),
    ('dimension', 'provider_display_name', ['not_null', 'not_blank']),
    ('file_quality', 'provider_quality_key', ['unique', 'not_null']),
    ('file_quality', 'total_records', ['not_null']),
    ('file_quality', 'reject_rate', ['between'])
),
contents AS (
    SELECT unnest(['bronze', 'validated']) AS table_name, to_json(r) AS cells FROM judged_records r
    UNION ALL SELECT 'rejects', to_json(r) FROM judged_records r WHERE NOT is_valid_record
    UNION ALL SELECT unnest(['clean', 'dimension']), to_json(r)
        FROM (SELECT *, npi || ',' || tin AS "npi,tin" FROM surviving_records) r
    UNION ALL SELECT 'file_quality', to_json(r) FROM file_quality r
),
tallies AS (
    SELECT
        table_name, column_name, cells ->> column_name AS value, count(*) AS n,
        count(*) FILTER ((cells ->> 'network_status') = 'ACTIVE') AS n_active
    FROM listed JOIN contents USING (table_name)
    GROUP BY ALL
)
SELECT
    table_name, column_name, check_name,
    ifnull(sum(CASE check_name
        WHEN 'not_null' THEN if(value IS NULL, n, 0)
        WHEN 'not_blank' THEN if(trim(value, ' ') <> '', 0, n)
        WHEN 'unique' THEN if(value IS NOT NULL AND n > 1, 1, 0)
        WHEN 'unique_active' THEN if(value IS NOT NULL AND n_active > 1, 1, 0)
        WHEN 'between' THEN if(try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 1, n, 0)
        WHEN 'accepted_values' THEN if(NOT list_contains(MAP {
            'provider_type': ['INDIVIDUAL', 'ORGANIZATION'],
            'network_status': ['ACTIVE', 'TERMINATED', 'PENDING']
        }[column_name], value), 1, 0)
        WHEN 'format' THEN if(regexp_full_match(value, MAP {
            'npi': '[0-9]{10}', 'tin': '[0-9]{9}', 'state': '[A-Z]{2}', 'zip5': '[0-9]{5}'
        }[column_name]), 0, n)
    END), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT table_name, column_name, unnest(check_names) AS check_name FROM listed)
LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name, check_name
