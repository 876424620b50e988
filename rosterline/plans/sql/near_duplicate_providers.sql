-- DuckDB measures edits in bytes, so each name is first spelled with one byte per character that
-- the pair uses. Since a character has at most four bytes, most pairs are ruled out before that.
-- uses: surviving_records
WITH named AS (
    SELECT npi, zip5, provider_display_name AS name, string_split(name, '') AS letters
    FROM surviving_records WHERE length(provider_display_name) >= 6
)
SELECT * EXCLUDE (alphabet) FROM (
    SELECT
        a.npi AS npi_a, b.npi AS npi_b, a.zip5, list_distinct(a.letters || b.letters) AS alphabet,
        levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')
        )::INTEGER AS edit_distance
    FROM named AS a JOIN named AS b ON a.zip5 = b.zip5 AND a.npi < b.npi
    WHERE abs(len(a.letters) - len(b.letters)) <= 2 AND levenshtein(a.name, b.name) <= 2 * 4
)
WHERE edit_distance <= 2
