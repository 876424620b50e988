-- uses: judged_records, logged_survivors
SELECT
    batch_at,
    source_system,
    count(*) AS landed,
    count(*) FILTER (NOT is_logged) AS ignored,
    count(*) FILTER (is_logged AND NOT is_valid_record) AS rejected,
    count(*) FILTER (is_logged AND is_valid_record AND NOT survives) AS superseded,
    count(*) FILTER (survives) AS published
FROM (
    SELECT *, precedence IN (SELECT precedence FROM logged_survivors) AS survives
    FROM judged_records
)
GROUP BY ALL
