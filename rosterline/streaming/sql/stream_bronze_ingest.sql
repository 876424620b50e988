-- uses: incremental_append
SELECT * FROM incremental_append
