-- uses: judged_records
SELECT
    window_start,
    window_start + INTERVAL 7 DAY AS window_end,
    source_system,
    count(*) AS total_records,
    count(*) FILTER (NOT is_valid_record) AS rejected_records,
    rejected_records / total_records AS reject_rate
FROM (
    SELECT *, date_trunc('day', ingested_at) - to_days(days_back) AS window_start
    FROM judged_records, range(7) AS offsets(days_back)
)
WHERE ingested_at IS NOT NULL
GROUP BY window_start, source_system
