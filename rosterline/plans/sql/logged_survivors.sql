-- Each provider's winning record among the logged ones.
-- uses: logged_records
SELECT DISTINCT ON (npi) * FROM logged_records WHERE is_valid_record ORDER BY precedence
