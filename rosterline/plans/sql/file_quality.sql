-- uses: file_counts
SELECT * EXCLUDE (only_logged, first_batch_at, last_batch_at) FROM file_counts WHERE NOT only_logged
