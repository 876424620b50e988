-- The survivors that runs find at the start of February, of March and, with all batches, of April.
-- Each run has the number of the run in daily_batch that sees the same records.
-- uses: logged_records
SELECT DISTINCT ON (run_number, npi) *, [
    tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1, city,
    state, zip5, phone, email
] AS tracked
FROM (VALUES
    (1, TIMESTAMP '2026-02-01'), (2, TIMESTAMP '2026-03-01'), (4, TIMESTAMP '2026-04-01')
) AS runs(run_number, run_at)
JOIN logged_records ON batch_at < run_at OR run_number = 4
WHERE is_valid_record
ORDER BY precedence
