-- uses: file_quality
SELECT * FROM file_quality
