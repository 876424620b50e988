-- uses: reject_drilldown, key_parts
SELECT
    md5(array_to_string([
        ifnull(part, null_part) FOR part IN [source_system, source_file_name, reject_reason_text]
    ], '-')) AS audit_key,
    source_system, source_file_name, reject_reason_text, rejected_records AS rejected_record_count
FROM reject_drilldown, key_parts
