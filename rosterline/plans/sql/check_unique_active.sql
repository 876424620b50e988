SELECT
    npi, count(*) AS n_records,
    min(version_id) AS first_version_id, max(version_id) AS last_version_id
FROM stored_history
WHERE valid_to IS NULL AND network_status = 'ACTIVE'
GROUP BY ALL
HAVING n_records > 1
