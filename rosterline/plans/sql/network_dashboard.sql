-- uses: surviving_records
SELECT
    states.label AS state,
    types.label AS provider_type,
    statuses.label AS network_status,
    count(*) AS providers,
    count(DISTINCT tin) AS tax_entities,
    count(*) FILTER (length(phone) = 10) AS with_phone,
    count(email) AS with_email
FROM surviving_records AS provider,
    unnest(['(all)', ifnull(provider.state, '(unknown)')]) AS states(label),
    unnest(['(all)', ifnull(provider.provider_type, '(unknown)')]) AS types(label),
    unnest(['(all)', ifnull(provider.network_status, '(unknown)')]) AS statuses(label)
GROUP BY ALL
