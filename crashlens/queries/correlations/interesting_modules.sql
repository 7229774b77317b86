-- uses: component_shares
SELECT product, version, os_name, crash_group, item AS module_file, group_with, group_total, os_with, os_total, gap
FROM component_shares
WHERE kind = 'module' AND is_suspect
