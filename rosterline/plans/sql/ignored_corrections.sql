-- uses: judged_records
WITH contents AS (
    SELECT *, min(batch_at) OVER (PARTITION BY bronze_record_key) AS first_batch_at, to_json([
        provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
        provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city,
        state, zip5, phone, email, network_status
    ])::VARCHAR AS content
    FROM judged_records
)
SELECT
    bronze_record_key, source_system, source_file_name, source_record_number, npi, first_batch_at,
    batch_at, is_valid_record
FROM contents
ANTI JOIN (SELECT * FROM contents WHERE is_logged) USING (bronze_record_key, content)
