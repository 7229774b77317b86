-- uses: correlation_counts, component_shares
WITH largest AS (
    SELECT product, version, os_name, crash_group, sum(crash_count)::BIGINT AS group_total
    FROM correlation_counts
    WHERE kind = 'crash' AND crash_group IS NOT NULL
    GROUP BY product, version, os_name, crash_group
    QUALIFY group_total > 10
        AND row_number() OVER (PARTITION BY product, version, os_name ORDER BY group_total DESC, crash_group) <= 300
)
SELECT product, version, os_name, crash_group, group_total,
    first(item ORDER BY group_with DESC, item) FILTER (kind = 'cpu' AND group_with > 0) AS top_cpu,
    first(item ORDER BY excess DESC, item) FILTER (kind = 'module' AND is_suspect) AS top_module,
    max(gap) FILTER (kind = 'module' AND is_suspect) AS module_gap,
    first(item ORDER BY excess DESC, item) FILTER (kind = 'addon' AND is_suspect) AS top_addon,
    max(gap) FILTER (kind = 'addon' AND is_suspect) AS addon_gap
FROM largest
LEFT JOIN component_shares USING (product, version, os_name, crash_group, group_total)
GROUP BY ALL
