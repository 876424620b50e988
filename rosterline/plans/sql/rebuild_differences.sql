-- uses: surviving_records, logged_survivors, tracked_names
SELECT
    rebuilt.npi,
    if(kept.npi IS NULL, 'added', 'changed') AS difference,
    if(kept.npi IS NULL, NULL, array_to_string([
        name FOR name IN names
        IF (to_json(kept) ->> name) IS DISTINCT FROM (to_json(rebuilt) ->> name)
    ], '|')) AS changed_columns,
    kept.ingested_at AS incremental_ingested_at,
    rebuilt.ingested_at AS rebuilt_ingested_at
FROM surviving_records AS rebuilt
LEFT JOIN logged_survivors AS kept ON kept.npi = rebuilt.npi, tracked_names
WHERE changed_columns IS DISTINCT FROM ''
