-- uses: judged_records
WITH RECURSIVE
filed AS (
    SELECT DISTINCT source_system, provider_id, npi FROM judged_records WHERE is_valid_record
),
linking AS (FROM filed WHERE provider_id <> '' AND npi <> repeat(npi[1], 10)),
links AS (
    SELECT DISTINCT one.npi, other.npi AS neighbour
    FROM linking AS one JOIN linking AS other USING (source_system, provider_id)
),
reached(npi, origin) AS (
    SELECT npi, npi FROM filed
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (npi) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY cluster_npi) AS cluster_size
FROM (SELECT npi, min(origin) AS cluster_npi FROM reached GROUP BY npi)
