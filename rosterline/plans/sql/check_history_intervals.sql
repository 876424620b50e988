-- uses: numbered_versions
SELECT
    own.version_id,
    own.npi,
    unnest([entry.key FOR entry IN map_entries(MAP {
        'empty_interval': own.valid_to <= own.valid_from,
        'open_not_last': own.valid_to IS NULL AND later.npi IS NOT NULL,
        'overlap': own.valid_to > later.valid_from,
        'gap': own.valid_to < later.valid_from,
        'closed_last': own.valid_to IS NOT NULL AND later.npi IS NULL,
        'no_change': own.tracked IS NOT DISTINCT FROM later.tracked
    }) IF entry.value]) AS problem,
    later.version_id AS next_version_id
FROM numbered_versions AS own
LEFT JOIN numbered_versions AS later
    ON later.npi = own.npi AND later.version_number = own.version_number + 1
