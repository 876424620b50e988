-- uses: file_counts
WITH files AS (SELECT * FROM file_counts WHERE NOT only_logged)
SELECT
    own.source_system, own.source_file_name, own.first_batch_at, own.total_records,
    own.rejected_records, own.reject_rate,
    ifnull(sum(past.total_records), 0)::BIGINT AS baseline_records,
    sum(past.rejected_records) / sum(past.total_records) AS baseline_rate,
    (own.total_records >= 20 AND 10 * own.rejected_records * sum(past.total_records)
        > own.total_records * (10 * sum(past.rejected_records) + sum(past.total_records))
    ) IS TRUE AS is_degraded
FROM files AS own
LEFT JOIN files AS past
    ON past.source_system = own.source_system AND past.first_batch_at < own.first_batch_at
    AND past.first_batch_at >= own.first_batch_at - INTERVAL 14 DAY
GROUP BY 1, 2, 3, 4, 5, 6
