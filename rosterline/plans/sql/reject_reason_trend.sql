-- uses: judged_records
WITH
weekly AS (SELECT date_trunc('week', batch_at)::DATE AS week_start, * FROM judged_records),
totals AS (SELECT week_start, source_system, count(*) AS total_records FROM weekly GROUP BY ALL),
failures AS (
    SELECT *, count(*) AS failing_records
    FROM (SELECT week_start, source_system, unnest(reject_reasons) AS reason_code FROM weekly)
    GROUP BY ALL
)
SELECT
    own.*,
    totals.total_records,
    own.failing_records / totals.total_records AS failure_rate,
    ifnull(past.failing_records, 0) / past_totals.total_records AS previous_rate
FROM failures AS own
JOIN totals
    ON totals.week_start = own.week_start
    AND totals.source_system IS NOT DISTINCT FROM own.source_system
LEFT JOIN totals AS past_totals
    ON past_totals.week_start = own.week_start - 7
    AND past_totals.source_system IS NOT DISTINCT FROM own.source_system
LEFT JOIN failures AS past
    ON past.week_start = own.week_start - 7 AND past.reason_code = own.reason_code
    AND past.source_system IS NOT DISTINCT FROM own.source_system
