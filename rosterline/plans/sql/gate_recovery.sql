-- uses: logged_records
WITH
with_lineage AS (
    FROM logged_records WHERE source_system || source_file_name || source_record_number IS NOT NULL
),
largest_files AS (
    SELECT source_system, source_file_name FROM with_lineage
    GROUP BY source_system, source_file_name
    QUALIFY row_number() OVER (
        PARTITION BY source_system || '-' || source_file_name ORDER BY count(*) DESC, source_system
    ) = 1
),
in_own_file AS (FROM with_lineage SEMI JOIN largest_files USING (source_system, source_file_name)),
with_own_key AS (
    SELECT DISTINCT ON (bronze_record_key) * FROM in_own_file
    ORDER BY is_valid_record DESC, precedence
),
published AS (
    SELECT npi, min(precedence) AS best FROM with_own_key
    WHERE is_valid_record AND trim(provider_display_name, ' ') <> '' GROUP BY npi
)
SELECT
    provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
    provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city, state,
    zip5, phone, email, network_status, source_system, source_file_name, source_record_number,
    ingested_at, bronze_record_key,
    CASE
        WHEN precedence NOT IN (SELECT precedence FROM with_lineage) THEN 'null_lineage'
        WHEN precedence NOT IN (SELECT precedence FROM in_own_file) THEN 'file_key_collision'
        WHEN precedence NOT IN (SELECT precedence FROM with_own_key) THEN 'repeated_key'
        WHEN is_valid_record AND (best IS NULL OR precedence < best) THEN 'nameless'
    END AS quarantine_reason,
    precedence IS NOT DISTINCT FROM best AS is_published
FROM logged_records LEFT JOIN published USING (npi)
