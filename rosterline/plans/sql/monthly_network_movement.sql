WITH
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM stored_history
),
in_force AS (
    SELECT DISTINCT ON (month_start, side, npi) month_start, side, npi, state, network_status
    FROM (SELECT *, month_start + to_months(side) AS instant FROM months, (VALUES (0), (1)) s(side))
    JOIN stored_history ON valid_from <= instant AND instant < ifnull(valid_to, 'infinity')
    ORDER BY valid_from DESC, version_id DESC
)
SELECT
    month_start,
    state,
    count(*) FILTER (at_start) AS active_at_start,
    count(*) FILTER (NOT at_start) AS joined,
    count(*) FILTER (NOT at_end) AS departed,
    count(*) FILTER (at_end) AS active_at_end
FROM (
    SELECT month_start, state, npi, bool_or(side = 0) AS at_start, bool_or(side = 1) AS at_end
    FROM in_force WHERE network_status = 'ACTIVE' GROUP BY ALL
)
GROUP BY month_start, state
