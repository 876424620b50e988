-- Each provider's winning record among all landed ones.
-- uses: judged_records
SELECT DISTINCT ON (npi) * FROM judged_records WHERE is_valid_record ORDER BY precedence
