-- uses: stack_headers, stack_modules
SELECT uuid, 'cpu' AS kind, cpu_name || ' with ' || cpu_cores || ' cores' AS item, NULL AS item_version
FROM stack_headers
WHERE source = 'report' AND item IS NOT NULL
UNION
SELECT uuid, 'module', module_file, coalesce(if(starts_with(os_name, 'Win'), module_version, debug_id), '')
FROM stack_modules JOIN reports USING (uuid)
WHERE source = 'report' AND module_file IS NOT NULL
UNION
SELECT uuid, 'addon', addon.addon_id, coalesce(addon.addon_version, '')
FROM (SELECT uuid, unnest(addons) AS addon FROM reports)
WHERE addon.addon_id IS NOT NULL
