-- uses: correlation_counts
WITH daily AS (
    SELECT report_date, os_name, crash_group, kind, item, sum(crash_count) AS n
    FROM correlation_counts
    WHERE item_version IS NULL
    GROUP BY ALL
), tested AS (
    SELECT report_date, os_name, g.crash_group, g.n AS group_total, o.n AS os_total,
        count(*) OVER (PARTITION BY os_name, g.crash_group) AS days_tested
    FROM daily g
    JOIN daily o USING (report_date, os_name, kind)
    WHERE kind = 'crash' AND g.crash_group IS NOT NULL AND o.crash_group IS NULL AND g.n >= 10
), flagged AS (
    SELECT report_date, os_name, g.crash_group, kind, item, days_tested,
        (g.n * os_total - o.n * group_total) / (group_total * os_total) AS gap
    FROM daily g
    JOIN tested USING (report_date, os_name, crash_group)
    JOIN daily o USING (report_date, os_name, kind, item)
    WHERE kind IN ('module', 'addon') AND o.crash_group IS NULL
        AND 20 * (g.n * os_total - o.n * group_total) >= group_total * os_total
)
SELECT os_name, crash_group, kind, item, days_tested, count(*) AS days_flagged, min(report_date) AS first_flagged,
    max(report_date) AS last_flagged, max(gap) AS peak_gap,
    first(report_date ORDER BY gap DESC, report_date) AS peak_date
FROM flagged
GROUP BY ALL
