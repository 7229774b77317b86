-- uses: windowed_reports
SELECT window_end, product_version_id, signature, os_name, os_version, count(*) AS crash_count,
    sum(coalesce(uptime, 0))::BIGINT AS uptime_sum, count(hangid) AS hang_count,
    count(*) FILTER (process_type = 'plugin') AS plugin_count
FROM windowed_reports
WHERE completed_datetime <= window_end + INTERVAL 2 HOUR
GROUP BY ALL
