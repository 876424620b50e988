-- uses: key_parts
SELECT
    bronze_record_key,
    count(*) AS n_records,
    count(DISTINCT batch_at) AS n_batches,
    count(DISTINCT lineage) AS n_triples,
    CASE
        WHEN n_triples > 1 THEN 'collision'
        WHEN list(batch_at ORDER BY batch_at)[2] = min(batch_at) THEN 'repeated_in_batch'
        ELSE 'resent'
    END AS cause
FROM (
    SELECT
        batch_at,
        [source_system, source_file_name, source_record_number] AS lineage,
        md5(array_to_string([ifnull(part, null_part) FOR part IN lineage], '-'))
            AS bronze_record_key
    FROM raw_provider, key_parts
)
GROUP BY bronze_record_key
HAVING n_records > 1
