-- uses: file_counts, run_times
SELECT
    file_counts.* EXCLUDE (only_logged, first_batch_at, last_batch_at),
    last_batch_at AS max_silver_loaded_at,
    if(last_batch_at = second_run, second_run, first_run) AS gold_loaded_at
FROM file_counts, run_times
WHERE only_logged
