-- uses: standard_records
SELECT npi, tin, count(*) AS n_records FROM standard_records GROUP BY ALL HAVING n_records > 1
