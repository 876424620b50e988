-- The tracked columns, as a list.
SELECT [
    'tin', 'provider_display_name', 'taxonomy_code', 'credential', 'network_status',
    'address_line_1', 'city', 'state', 'zip5', 'phone', 'email'
] AS names
