-- uses: row_count_audit, reject_summary
WITH audited AS (
    SELECT 'row_count_audit' AS table_name, audit_key, invocation_id AS other FROM row_count_audit
    UNION ALL
    SELECT 'reject_summary', audit_key, reject_reason_text FROM reject_summary
)
SELECT
    table_name, column_name, check_name,
    CASE
        WHEN check_name = 'unique' THEN count(DISTINCT audit_key) FILTER (copies > 1)
        WHEN column_name = 'audit_key' THEN count(copies) - count(audit_key)
        ELSE count(copies) - count(other)
    END AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('row_count_audit', 'audit_key', 'unique'),
    ('row_count_audit', 'audit_key', 'not_null'),
    ('row_count_audit', 'invocation_id', 'not_null'),
    ('reject_summary', 'audit_key', 'unique'),
    ('reject_summary', 'audit_key', 'not_null'),
    ('reject_summary', 'reject_reason_text', 'not_null')
) AS listed(table_name, column_name, check_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, audit_key) AS copies FROM audited)
    USING (table_name)
GROUP BY table_name, column_name, check_name
