-- uses: judged_records, surviving_records
SELECT
    won.npi,
    won.ingested_at AS published_ingested_at,
    won.network_status AS published_status,
    count(*) AS blocked_records,
    max(blocked.ingested_at) AS newest_blocked_at,
    array_to_string(list_sort(list_distinct(flatten(list(blocked.reject_reasons)))), '|')
        AS reason_codes,
    bool_or(won.network_status = 'ACTIVE' AND blocked.network_status = 'TERMINATED') IS TRUE
        AS hides_termination
FROM surviving_records AS won
JOIN judged_records AS blocked ON blocked.npi = won.npi AND blocked.ingested_at > won.ingested_at
WHERE NOT blocked.is_valid_record
GROUP BY 1, 2, 3
