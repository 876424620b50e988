-- uses: answered_lookups
SELECT
    lookup_id, requester, npi, as_of, outcome, version_id, tin, network_status,
    if(outcome = 'found', network_status IS NOT DISTINCT FROM 'ACTIVE', NULL) AS in_network
FROM answered_lookups
