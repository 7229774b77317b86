-- uses: stack_modules
SELECT DISTINCT date_processed::DATE AS report_date, product, os_name, module_file, debug_file, debug_id
FROM stack_modules
JOIN reports USING (uuid)
WHERE source = 'report' AND os_name || module_file || debug_file || debug_id IS NOT NULL
