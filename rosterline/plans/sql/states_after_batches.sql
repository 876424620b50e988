-- Each provider's survivor after every batch that has a valid record of it.
-- uses: logged_records
SELECT
    *,
    tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY npi ORDER BY seen_at) AS opens_version,
    seen_at = min(seen_at) OVER (PARTITION BY npi) AS is_first
FROM (
    SELECT DISTINCT ON (known.npi, seen_at) known.*, seen_at, [
        tin, provider_display_name, taxonomy_code, credential, network_status, address_line_1,
        city, state, zip5, phone, email
    ] AS tracked
    FROM (
        SELECT DISTINCT npi, batch_at AS seen_at FROM logged_records WHERE is_valid_record
    ) AS seen
    JOIN logged_records AS known
        ON known.npi = seen.npi AND known.batch_at <= seen_at AND known.is_valid_record
    ORDER BY precedence
)
