-- uses: logged_records, logged_survivors
SELECT
    won.npi, won.provider_sk, won.bronze_record_key, won.source_system, won.source_file_name,
    won.source_record_number, won.ingested_at, won.batch_at AS loaded_at,
    count(*) FILTER (other.is_valid_record) - 1 AS superseded_records,
    count(*) FILTER (NOT other.is_valid_record) AS rejected_records,
    count(DISTINCT other.source_system) AS source_systems,
    min(other.batch_at) AS first_loaded_at
FROM logged_survivors AS won JOIN logged_records AS other USING (npi)
GROUP BY ALL
