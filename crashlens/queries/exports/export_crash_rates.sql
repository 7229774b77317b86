-- uses: daily_crash_counts, daily_active_users
WITH sums AS (
    SELECT product_version_id, report_date, sum(if(os_family <> 'Unknown', user_count, 0))::BIGINT AS user_count,
        if(throttle > 0, throttle::DOUBLE / 100, 1) AS sample_fraction,
        sum(if(crash_code = 'C', crash_count, 0))::BIGINT AS crash_count,
        sum(if(crash_code = 'P', crash_count, 0))::BIGINT AS oopp_count,
        sum(if(crash_code = 'H', crash_count, 0))::BIGINT AS hang_unique_count,
        sum(if(crash_code = 'c', crash_count, 0))::BIGINT AS hang_browser_count,
        sum(if(crash_code = 'p', crash_count, 0))::BIGINT AS hang_plugin_count
    FROM (FROM daily_crash_counts UNION ALL BY NAME SELECT *, adu_date AS report_date FROM daily_active_users)
    JOIN product_versions USING (product_version_id)
    GROUP BY ALL
)
SELECT product_version_id, report_date, user_count, sample_fraction,
    crash_count, crash_count * weight AS crash_ratio, oopp_count, oopp_count * weight AS oopp_ratio,
    hang_unique_count, hang_unique_count * weight AS hang_unique_ratio,
    hang_browser_count, hang_browser_count * weight AS hang_browser_ratio,
    hang_plugin_count, hang_plugin_count * weight AS hang_plugin_ratio
FROM (SELECT *, if(user_count > 0, 1 / sample_fraction / user_count, 0) AS weight FROM sums)
