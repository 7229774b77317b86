-- uses: component_shares
SELECT product, version, os_name, crash_group, item AS cpu_kind, group_with, group_total, os_with, os_total,
    group_with / group_total AS group_share, os_with / os_total AS os_share
FROM component_shares
WHERE kind = 'cpu'
