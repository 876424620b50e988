-- uses: reject_records
SELECT *, rank() OVER (ORDER BY rejected_records DESC) AS size_rank
FROM (
    SELECT source_system, source_file_name, reject_reason_text, count(*) AS rejected_records
    FROM reject_records GROUP BY ALL
)
ORDER BY size_rank
