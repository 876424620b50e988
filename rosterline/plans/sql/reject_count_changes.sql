-- uses: logged_records
WITH
runs AS (
    SELECT
        invocation_id, run_at,
        lag(invocation_id) OVER in_turn AS previous_invocation_id,
        lag(run_at) OVER in_turn AS previous_run_at
    FROM load_runs
    WINDOW in_turn AS (ORDER BY run_at, invocation_id)
)
SELECT
    invocation_id, run_at, previous_invocation_id,
    source_system, source_file_name, reject_reason_text,
    count(*) FILTER (batch_at <= previous_run_at) AS previous_count,
    count(*) AS rejected_record_count,
    rejected_record_count - previous_count AS count_change
FROM runs JOIN logged_records ON batch_at <= run_at AND NOT is_valid_record
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count_change > 0
