-- uses: monthly_dimensions, daily_batch
WITH
opened AS (
    SELECT npi, run_at, network_status, tracked
    FROM monthly_dimensions JOIN daily_batch USING (run_number)
    WHERE gate_status = 'pass'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY npi ORDER BY run_at)
),
histories AS (
    SELECT
        npi, count(*) AS versions, max(run_at) AS current_since,
        last(network_status ORDER BY run_at) AS history_status
    FROM opened GROUP BY npi
),
rejected AS (SELECT npi, count(*) AS rejects FROM logged_records WHERE NOT is_valid_record GROUP BY 1)
SELECT
    row_number() OVER (ORDER BY npi) AS position,
    npi, provider_display_name, address_line_1, phone, email, network_status,
    source_system, source_file_name, source_record_number,
    ifnull(rejects, 0) AS rejected_records, ifnull(versions, 0) AS version_count,
    current_since, history_status
FROM monthly_dimensions LEFT JOIN rejected USING (npi) LEFT JOIN histories USING (npi)
WHERE run_number = 4
ORDER BY position
