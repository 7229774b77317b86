-- uses: component_shares
SELECT product, version, os_name, crash_group, s.kind, item, item_version, group_with, group_total, os_with, os_total,
    if(s.kind = 'module' AND starts_with(os_name, 'Mac OS X'), title, NULL) AS description
FROM component_shares s
SEMI JOIN (FROM component_shares WHERE is_suspect) USING (product, version, os_name, crash_group, kind, item)
LEFT JOIN lookups l ON l.kind = 'mac_debug_id' AND entry = item_version
WHERE item_version IS NOT NULL
