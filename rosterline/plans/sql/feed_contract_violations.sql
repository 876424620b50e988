WITH
limits AS (
    SELECT max_length, unnest(names) AS column_name FROM (VALUES
        (10, ['state']),
        (20, ['npi', 'tin', 'taxonomy_code', 'credential', 'gender', 'zip_code']),
        (30, ['phone']),
        (50, ['provider_id', 'provider_type', 'network_status', 'source_record_number']),
        (100, ['provider_first_name', 'provider_last_name', 'city', 'source_system']),
        (255, ['organization_name', 'address_line_1', 'address_line_2', 'email',
            'source_file_name'])
    ) AS declared(max_length, names)
),
cells AS (
    FROM (SELECT *, struct_pack(source_system, source_file_name, source_record_number) AS lineage
        FROM raw_provider)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at, batch_at, lineage))))
)
SELECT lineage.*, batch_at, column_name, violation, length(value)::INTEGER AS value_length
FROM cells JOIN limits USING (column_name),
    (VALUES ('TOO_LONG'), ('NOT_INTEGER')) AS kinds(violation)
WHERE CASE violation
    WHEN 'TOO_LONG' THEN length(value) > max_length
    ELSE column_name = 'source_record_number'
        AND try_cast(regexp_extract(value, '\A *([+-]?[0-9]+) *\z', 1) AS INTEGER) IS NULL
END
