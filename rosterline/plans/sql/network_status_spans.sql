-- A span starts wherever no earlier interval of the same status reaches.
WITH
intervals AS (
    SELECT npi, network_status, valid_from, ifnull(valid_to, 'infinity') AS until
    FROM stored_history WHERE until > valid_from
),
starts AS (
    SELECT DISTINCT npi, network_status, valid_from AS span_from
    FROM intervals AS own
    WHERE NOT EXISTS (
        FROM intervals
        WHERE npi = own.npi AND network_status IS NOT DISTINCT FROM own.network_status
            AND valid_from < own.valid_from AND until >= own.valid_from
    )
)
SELECT
    npi, network_status, span_from, nullif(max(until), 'infinity') AS span_to, count(*) AS versions
FROM (
    SELECT *, (
        SELECT max(span_from) FROM starts
        WHERE npi = own.npi AND network_status IS NOT DISTINCT FROM own.network_status
            AND span_from <= own.valid_from
    ) AS span_from
    FROM intervals AS own
)
GROUP BY npi, network_status, span_from
