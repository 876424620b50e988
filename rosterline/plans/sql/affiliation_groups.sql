-- The least NPI of a group is the least NPI of one of its TINs, so only those are spread.
-- uses: judged_records, surviving_records
WITH RECURSIVE
ties AS (
    SELECT DISTINCT npi, tin FROM judged_records
    WHERE is_valid_record AND npi <> repeat(npi[1], 10) AND tin <> repeat(tin[1], 9)
),
links AS (
    SELECT DISTINCT one.tin, other.tin AS neighbour FROM ties AS one JOIN ties AS other USING (npi)
),
reached(tin, origin) AS (
    SELECT tin, min(npi) FROM ties GROUP BY tin
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (tin)
),
members AS (
    FROM ties JOIN (SELECT tin, min(origin) AS least_npi FROM reached GROUP BY tin) USING (tin)
),
sizes AS (
    SELECT least_npi, count(DISTINCT npi) AS npis, count(DISTINCT tin) AS tins
    FROM members GROUP BY least_npi
)
SELECT DISTINCT
    npi, ifnull(least_npi, npi) AS group_npi,
    ifnull(npis, 1) AS group_providers, ifnull(tins, 0) AS group_tins
FROM surviving_records LEFT JOIN members USING (npi) LEFT JOIN sizes USING (least_npi)
