-- Every landed record in bronze form, and whether the log takes it.
-- uses: key_parts
SELECT *, batch_at = min(batch_at) OVER (PARTITION BY bronze_record_key) AS is_logged
FROM (
    SELECT
        landed.* REPLACE (
            upper(provider_type) AS provider_type, upper(taxonomy_code) AS taxonomy_code,
            upper(credential) AS credential, upper(gender) AS gender, upper(state) AS state,
            lower(email) AS email, upper(network_status) AS network_status,
            try_cast(
                regexp_extract(source_record_number, '\A *([+-]?[0-9]+) *\z', 1) AS INTEGER
            ) AS source_record_number
        ),
        md5(array_to_string([
            coalesce(part, null_part)
            FOR part IN [source_system, source_file_name, landed.source_record_number]
        ], '-')) AS bronze_record_key
    FROM raw_provider AS landed, key_parts
)
