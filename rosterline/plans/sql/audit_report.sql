-- uses: row_count_audit
SELECT * EXCLUDE (audit_key) FROM row_count_audit
ORDER BY audited_at DESC, invocation_id, model_name
