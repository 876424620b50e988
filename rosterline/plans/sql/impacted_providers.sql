-- uses: logged_records, run_times
WITH
stored AS (
    SELECT npi, arg_min(batch_at, precedence) AS loaded_at
    FROM logged_records, run_times
    WHERE is_valid_record AND batch_at < second_run
    GROUP BY npi
),
mark AS (SELECT ifnull(max(loaded_at), '1900-01-01') AS high_water_mark FROM stored)
SELECT
    npi,
    high_water_mark,
    count(*) FILTER (batch_at > high_water_mark) AS pending_records,
    count(*) AS valid_records,
    npi NOT IN (SELECT npi FROM stored) AS is_new
FROM logged_records, mark
WHERE is_valid_record
GROUP BY npi, high_water_mark
HAVING pending_records > 0
