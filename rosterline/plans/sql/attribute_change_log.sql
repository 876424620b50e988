-- uses: numbered_versions, tracked_names
SELECT * FROM (
    SELECT
        later.npi, later.version_id, later.valid_from AS changed_at, unnest(names) AS attribute,
        unnest(earlier.tracked) AS old_value, unnest(later.tracked) AS new_value
    FROM numbered_versions AS later
    JOIN numbered_versions AS earlier
        ON earlier.npi = later.npi AND earlier.version_number + 1 = later.version_number,
    tracked_names
)
WHERE old_value IS DISTINCT FROM new_value
