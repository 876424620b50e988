-- The times of a run over all batches but the newest, and of the run that adds the newest.
SELECT
    max(batch_at) FILTER (batch_at < (SELECT max(batch_at) FROM raw_provider)) AS first_run,
    max(batch_at) AS second_run
FROM raw_provider
