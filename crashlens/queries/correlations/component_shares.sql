-- uses: correlation_counts
WITH totals AS (
    SELECT * EXCLUDE (report_date, crash_count), sum(crash_count)::BIGINT AS n FROM correlation_counts GROUP BY ALL
), grid AS (
    SELECT product, version, os_name, g.crash_group, i.kind, i.item, i.item_version,
        g.n AS group_total, i.n AS os_with, o.n AS os_total
    FROM (FROM totals WHERE kind = 'crash' AND crash_group IS NOT NULL AND n >= 10) g
    JOIN (FROM totals WHERE kind = 'crash' AND crash_group IS NULL) o USING (product, version, os_name)
    JOIN (FROM totals WHERE kind <> 'crash' AND crash_group IS NULL) i USING (product, version, os_name)
)
SELECT g.*, coalesce(t.n, 0) AS group_with, group_with / group_total - os_with / os_total AS gap,
    group_with * os_total - os_with * group_total AS excess,
    g.item_version IS NULL AND 20 * excess >= group_total * os_total AS is_suspect
FROM grid g
LEFT JOIN totals t ON t.product = g.product AND t.version = g.version AND t.os_name = g.os_name
    AND t.crash_group = g.crash_group AND t.kind = g.kind AND t.item = g.item
    AND t.item_version IS NOT DISTINCT FROM g.item_version
