-- uses: daily_crash_counts, daily_active_users
SELECT c.*, coalesce(user_count, 0) AS user_count, if(throttle > 0, throttle::DOUBLE / 100, 1) AS sample_fraction
FROM (
    SELECT product_version_id, report_date, os_short, sum(crash_count)::BIGINT AS crash_count
    FROM daily_crash_counts
    WHERE crash_code IN ('C', 'p', 'T', 'P')
    GROUP BY ALL
) c
JOIN product_versions USING (product_version_id)
LEFT JOIN daily_active_users u
    ON u.product_version_id = c.product_version_id AND adu_date = report_date AND starts_with(os_family, os_short)
