-- What is in force can change only where some version starts or ends.
-- uses: numbered_versions
WITH
timeline AS (
    SELECT DISTINCT ON (instants.npi, since) instants.*, version.* EXCLUDE (npi)
    FROM (SELECT npi, unnest([valid_from, valid_to]) AS since FROM stored_history) AS instants
    LEFT JOIN numbered_versions AS version
        ON version.npi = instants.npi
        AND valid_from <= since AND since < ifnull(valid_to, 'infinity')
    WHERE since IS NOT NULL
    ORDER BY version_number DESC
),
changes AS (
    FROM timeline
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY npi ORDER BY since)
),
stretches AS (
    SELECT * REPLACE (
        since AS valid_from, lead(since) OVER (PARTITION BY npi ORDER BY since) AS valid_to
    ), since > min(since) OVER (PARTITION BY version_id) AS is_resumed
    FROM changes
    QUALIFY version_id IS NOT NULL
),
repaired AS (
    FROM stretches WHERE NOT is_resumed
    UNION ALL BY NAME
    SELECT * REPLACE (
        (SELECT max(version_id) FROM stored_history) + row_number() OVER (ORDER BY npi, since)
            AS version_id
    ) FROM stretches WHERE is_resumed
    UNION ALL BY NAME (
        SELECT DISTINCT ON (npi) * REPLACE (valid_from AS valid_to)
        FROM numbered_versions ANTI JOIN stretches USING (npi) ORDER BY version_number DESC
    )
)
SELECT
    version_id, npi,
    tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1, city,
    state, zip5, phone, email, provider_type, gender, address_line_2, valid_from, valid_to
FROM repaired
