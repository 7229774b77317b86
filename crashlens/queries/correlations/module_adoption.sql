-- uses: stack_modules
SELECT product, version, os_name, coalesce(first_file, 'no_module') AS module_file, count(*) AS crash_count
FROM reports
LEFT JOIN (
    SELECT uuid, min_by(module_file, module_index) AS first_file
    FROM stack_modules
    WHERE source = 'report' AND starts_with(module_file, 'd2d')
    GROUP BY ALL
) USING (uuid)
GROUP BY ALL
