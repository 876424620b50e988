-- uses: provider_dimension
SELECT
    source.npi, source.tin, source.provider_id, source.provider_type, source.provider_display_name,
    source.taxonomy_code, source.network_status, source.address_line_1, source.city, source.state,
    source.zip5::INTEGER AS zip5, source.phone, stored.fax, source.source_ingested_at,
    if(stored.npi IS NULL, 'inserted', 'updated') AS action
FROM provider_dimension AS source
LEFT JOIN stored_dimension AS stored ON stored.npi = source.npi
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM stored_dimension ANTI JOIN provider_dimension USING (npi)
