SELECT * FROM raw_provider
QUALIFY source_system IS NULL OR provider_id IS NULL
    OR batch_at = max(batch_at) OVER (PARTITION BY source_system, provider_id)
