-- Every request with its outcome and the version found.
SELECT DISTINCT ON (lookup_id)
    request.*,
    version.* EXCLUDE (npi),
    CASE
        WHEN NOT is_sound THEN 'bad_request'
        WHEN request.npi NOT IN (SELECT npi FROM stored_history) THEN 'unknown_npi'
        WHEN version_id IS NULL THEN 'not_covered'
        ELSE 'found'
    END AS outcome
FROM (
    SELECT *, (length(npi) = 10 AND as_of IS NOT NULL) IS TRUE AS is_sound
    FROM (
        SELECT * REPLACE (list_aggregate(regexp_extract_all(npi, '[0-9]'), 'string_agg', '') AS npi)
        FROM history_lookups
    )
) AS request
LEFT JOIN stored_history AS version
    ON version.npi = if(is_sound, request.npi, NULL)
    AND valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
ORDER BY valid_from DESC, version_id DESC
