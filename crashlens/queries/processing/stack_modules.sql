-- uses: header_fields
SELECT source, uuid, (row_number() OVER (PARTITION BY source, uuid ORDER BY line_no) - 1)::INT AS module_index,
    f[2] AS module_file, f[3] AS module_version, f[4] AS debug_file, f[5] AS debug_id, f[6] AS base_address,
    f[7] AS max_address, coalesce(f[8] = '1', false) AS is_main
FROM header_fields
WHERE len(f) >= 3 AND f[1] = 'Module'
