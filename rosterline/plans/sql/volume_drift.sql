-- uses: row_count_audit
SELECT *, avg(row_change) OVER (
    PARTITION BY model_name ORDER BY recency ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING
) AS usual_change
FROM (
    SELECT
        invocation_id, model_name, audited_at, row_number() OVER backwards AS recency, row_count,
        row_count - lead(row_count) OVER backwards AS row_change,
        row_change / nullif(lead(row_count) OVER backwards, 0) AS change_ratio
    FROM row_count_audit
    WINDOW backwards AS (PARTITION BY model_name ORDER BY audited_at DESC, invocation_id DESC)
)
ORDER BY recency, model_name
