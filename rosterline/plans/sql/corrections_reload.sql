-- uses: judged_records
WITH
contents AS (
    SELECT *, [
        provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
        provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city,
        state, zip5, phone, email, network_status
    ] AS provider, to_json(provider)::VARCHAR AS content
    FROM judged_records
),
log AS (FROM contents WHERE is_logged),
delivered_numbers AS (
    SELECT DISTINCT
        source_system, source_file_name, source_record_number AS delivered_number,
        md5(source_system || '-' || source_file_name || '-' || delivered_number) AS bronze_record_key
    FROM raw_provider
),
corrections AS (
    SELECT DISTINCT ON (source_system, source_file_name, delivered_number)
        *,
        source_file_name || strftime(batch_at, '.reload_%Y%m%d%H%M%S') AS new_name,
        md5(source_system || '-' || new_name || '-' || delivered_number) AS new_key
    FROM contents
    JOIN delivered_numbers USING (source_system, source_file_name, bronze_record_key)
    ANTI JOIN log USING (bronze_record_key, content)
    WHERE source_record_number IS NOT NULL
    ORDER BY batch_at DESC, precedence
),
survivors AS (
    SELECT DISTINCT ON (npi) precedence
    FROM (
        SELECT *, source_file_name AS new_name, bronze_record_key AS new_key FROM log
        UNION ALL BY NAME
        FROM corrections WHERE new_key NOT IN (SELECT bronze_record_key FROM log)
    )
    WHERE is_valid_record
    ORDER BY (ingested_at, new_name, source_record_number, new_key, provider) DESC
)
SELECT
    source_system, source_file_name, delivered_number AS source_record_number,
    new_key AS bronze_record_key, npi,
    corrections.bronze_record_key IN (SELECT bronze_record_key FROM log WHERE NOT is_valid_record)
        AS was_rejected,
    nullif(reject_reason_text, '') AS reject_reason_text,
    CASE
        WHEN new_key IN (SELECT bronze_record_key FROM log) THEN 'ignored'
        WHEN NOT is_valid_record THEN 'rejected'
        WHEN precedence IN (FROM survivors) THEN 'published'
        ELSE 'superseded'
    END AS outcome
FROM corrections
