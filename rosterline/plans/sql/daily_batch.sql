-- Only the checks that sound code can fail are counted: those of keys, lineage and names.
-- uses: logged_records, key_parts
WITH
runs(run_number, cutoff) AS (VALUES
    (1, TIMESTAMP '2026-02-01'), (2, TIMESTAMP '2026-03-01'), (3, TIMESTAMP '2026-03-01'),
    (4, TIMESTAMP 'infinity')
),
seen AS (SELECT *, source_system || '-' || source_file_name AS file_key
    FROM runs JOIN logged_records ON batch_at < cutoff),
dimensions AS (
    SELECT DISTINCT ON (run_number, npi) * FROM seen WHERE is_valid_record ORDER BY precedence
),
sizes AS (
    SELECT
        run_number,
        count(precedence) AS records,
        count(*) FILTER (NOT is_valid_record) AS rejects,
        count(DISTINCT npi) FILTER (is_valid_record) AS providers,
        count(DISTINCT (source_system, source_file_name)) FILTER (file_key IS NOT NULL) AS files,
        2 * (count(DISTINCT bronze_record_key) < records)::BIGINT
            + (count(DISTINCT bronze_record_key) FILTER (NOT is_valid_record) < rejects)::BIGINT
            + (count(source_system) < records)::BIGINT
            + (count(source_file_name) < records)::BIGINT
            + (count(source_record_number) < records)::BIGINT
            + (count(DISTINCT file_key) < files)::BIGINT AS failed_on_records
    FROM runs LEFT JOIN seen USING (run_number)
    GROUP BY run_number
),
gates AS (
    SELECT
        run_number,
        any_value(failed_on_records)
            + (count(provider_display_name) < count(npi))::BIGINT
            + (count(*) FILTER (trim(provider_display_name, ' ') <> '') < count(npi))::BIGINT
            AS failed_checks
    FROM sizes LEFT JOIN dimensions USING (run_number)
    GROUP BY run_number
),
passed AS (SELECT run_number FROM gates WHERE failed_checks = 0),
opened AS (
    SELECT run_number, [
        tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1,
        city, state, zip5, phone, email
    ] AS tracked
    FROM dimensions SEMI JOIN passed USING (run_number)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY npi ORDER BY run_number)
),
summarized AS (
    SELECT min(run_number) AS run_number
    FROM seen SEMI JOIN passed USING (run_number)
    WHERE NOT is_valid_record
    GROUP BY source_system, source_file_name, reject_reason_text
)
SELECT
    run_number, records AS bronze_rows, records AS validated_rows, rejects AS reject_rows,
    providers AS clean_rows, providers AS dimension_rows, files AS file_quality_rows,
    failed_checks, if(failed_checks = 0, 'pass', 'fail') AS gate_status,
    (SELECT count(*) FROM opened WHERE run_number <= sizes.run_number) AS history_rows,
    (SELECT 5 * count(*) FROM passed WHERE run_number <= sizes.run_number) AS row_count_audit_rows,
    (SELECT count(*) FROM summarized WHERE run_number <= sizes.run_number) AS reject_summary_rows
FROM sizes JOIN gates USING (run_number)
