-- uses: logged_records
SELECT
    md5(invocation_id || '-' || model_name) AS audit_key,
    invocation_id, model_name, row_count, run_at AS audited_at
FROM (
    SELECT
        invocation_id,
        run_at,
        count(batch_at) AS bronze,
        bronze AS validated,
        count(*) FILTER (NOT is_valid_record) AS rejects,
        count(DISTINCT npi) FILTER (is_valid_record) AS clean,
        clean AS dimension
    FROM load_runs LEFT JOIN logged_records ON batch_at <= run_at
    GROUP BY invocation_id, run_at
) UNPIVOT (row_count FOR model_name IN (bronze, validated, rejects, clean, dimension))
