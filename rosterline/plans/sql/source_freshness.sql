SELECT
    *,
    (epoch_us(run_at) - epoch_us(newest_ingested_at)) / 1e6 AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 48 * 3600 THEN 'error'
        WHEN age_seconds > 24 * 3600 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT invocation_id, run_at, 'system' AS scope, source_system,
        max(ingested_at) AS newest_ingested_at
    FROM load_runs JOIN raw_provider ON batch_at <= run_at
    WHERE source_system IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT invocation_id, run_at, 'table', NULL, max(ingested_at)
    FROM load_runs LEFT JOIN raw_provider ON batch_at <= run_at GROUP BY invocation_id, run_at
)
