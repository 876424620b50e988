-- uses: file_quality
SELECT source_system, source_file_name, total_records, rejected_records, reject_rate
FROM file_quality
WHERE reject_rate NOT BETWEEN 0 AND 0.25
