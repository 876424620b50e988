-- uses: quality_gate
SELECT
    *,
    'Provider run ' || status AS subject,
    if(failed_checks = 0, subject, 'Provider failures: ' || failures)
        || '. invocation_id=' || invocation_id AS body,
    json_object(
        'subject', subject, 'body', body, 'recipients', ['stewards@alerts.example']
    )::VARCHAR AS payload
FROM (
    SELECT
        ifnull(
            (SELECT invocation_id FROM load_runs ORDER BY run_at DESC, invocation_id DESC LIMIT 1),
            ''
        ) AS invocation_id,
        if(count(*) = 0, 'succeeded', 'failed') AS status,
        count(*) AS failed_checks,
        ifnull(string_agg(entry, ', ' ORDER BY entry), '') AS failures
    FROM (
        SELECT format('{}.{}.{} (fail)', table_name, column_name, check_name) AS entry
        FROM quality_gate WHERE status = 'fail'
    )
)
