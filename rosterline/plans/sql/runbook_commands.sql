-- Each step sees the records of one of the runs in daily_batch.
-- uses: monthly_dimensions, daily_batch
WITH
steps(step, command, run_number) AS (VALUES
    (1, 'build', 1), (2, 'snapshot', 1), (3, 'build', 2), (4, 'gate', 2), (5, 'audit', 2),
    (6, 'freshness', 2), (7, 'build', 4), (8, 'gate', 4), (9, 'snapshot', 4), (10, 'snapshot', 4),
    (11, 'audit', 4), (12, 'freshness', 4)
),
opened AS (
    SELECT step, tracked FROM steps JOIN monthly_dimensions USING (run_number)
    WHERE command = 'snapshot'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY npi ORDER BY step)
),
summarized AS (
    SELECT min(step) AS step
    FROM steps JOIN logged_records ON batch_at < '2026-03-01' OR run_number = 4
    WHERE command = 'audit' AND NOT is_valid_record
    GROUP BY source_system, source_file_name, reject_reason_text
),
ages AS (
    SELECT step, TIMESTAMP '2026-04-01' + to_hours(step) - max(ingested_at) AS age
    FROM steps JOIN raw_provider ON batch_at < '2026-03-01' OR run_number = 4
    WHERE command = 'freshness' GROUP BY step
)
SELECT
    step, command,
    CASE
        WHEN command = 'gate' THEN gate_status
        WHEN age <= INTERVAL 24 HOUR THEN 'pass'
        WHEN age <= INTERVAL 48 HOUR THEN 'warn'
        WHEN command = 'freshness' THEN 'error'
    END AS status,
    if(command = 'gate', failed_checks, NULL) AS failed_checks,
    bronze_rows, dimension_rows,
    (SELECT count(*) FROM opened WHERE step <= steps.step) AS history_rows,
    5 * count(*) FILTER (command = 'audit') OVER (ORDER BY step) AS row_count_audit_rows,
    (SELECT count(*) FROM summarized WHERE step <= steps.step) AS reject_summary_rows
FROM steps JOIN daily_batch USING (run_number) LEFT JOIN ages USING (step)
