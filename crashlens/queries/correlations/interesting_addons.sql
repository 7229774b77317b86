-- uses: component_shares
SELECT product, version, os_name, crash_group, item AS addon_id, group_with, group_total, os_with, os_total, gap,
    title AS addon_name, url AS addon_url, entry_version AS latest_version
FROM component_shares s
LEFT JOIN (
    FROM lookups WHERE kind IN ('addon_local', 'addon_site') QUALIFY kind = min(kind) OVER (PARTITION BY entry)
) ON entry = item
WHERE s.kind = 'addon' AND is_suspect
