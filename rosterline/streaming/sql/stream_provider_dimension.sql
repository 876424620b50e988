-- uses: provider_dimension
SELECT * FROM provider_dimension
