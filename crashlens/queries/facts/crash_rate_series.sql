-- uses: crash_cells, daily_active_users
WITH crashes AS (
    SELECT product_version_id, report_date, sum(crash_count / sample_fraction) AS scaled FROM crash_cells GROUP BY ALL
), users AS (
    SELECT product_version_id, adu_date AS report_date, sum(user_count) AS user_count
    FROM daily_active_users
    WHERE os_family <> 'Unknown'
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM (FROM crashes UNION ALL BY NAME FROM users)
)
SELECT product_version_id, report_date,
    if(user_count > 0, 100 * coalesce(scaled, 0) / user_count, NULL) AS crashes_per_100_users
FROM (SELECT DISTINCT product_version_id FROM crashes)
CROSS JOIN days
LEFT JOIN crashes USING (product_version_id, report_date)
LEFT JOIN users USING (product_version_id, report_date)
