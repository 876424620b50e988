-- uses: provider_dimension, numbered_versions, tracked_names
SELECT
    npi,
    version_id,
    CASE
        WHEN version_id IS NULL THEN 'new'
        WHEN provider_sk IS NULL THEN 'absent'
        WHEN stored.tracked IS DISTINCT FROM fresh.tracked THEN 'changed'
        WHEN [stored.provider_type, stored.gender, stored.address_line_2]
            IS DISTINCT FROM [fresh.provider_type, fresh.gender, fresh.address_line_2]
            THEN 'untracked_only'
        ELSE 'unchanged'
    END AS change,
    if(change = 'changed', array_to_string(list_filter(
        names, lambda name, i: stored.tracked[i] IS DISTINCT FROM fresh.tracked[i]
    ), '|'), NULL) AS changed_columns
FROM (
    SELECT DISTINCT ON (npi) * FROM numbered_versions WHERE valid_to IS NULL
    ORDER BY version_number DESC
) AS stored
FULL JOIN (
    SELECT *, [
        tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1,
        city, state, zip5, phone, email
    ] AS tracked
    FROM provider_dimension
) AS fresh USING (npi), tracked_names
