-- uses: judged_records, key_parts
WITH
audited AS (
    SELECT
        source_system, source_file_name, reject_reason_text, count(*) AS rejected_record_count,
        if(batch_at < '2026-03-01', TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01') AS audited_at
    FROM judged_records WHERE NOT is_valid_record GROUP BY ALL
),
summary AS (
    SELECT audited.* FROM audited, key_parts
    QUALIFY audited_at = max(audited_at) OVER (PARTITION BY concat_ws(
        '-', ifnull(source_system, null_part), ifnull(source_file_name, null_part),
        reject_reason_text
    ))
)
SELECT *, dense_rank() OVER (ORDER BY audited_at DESC) AS recency FROM summary ORDER BY recency
