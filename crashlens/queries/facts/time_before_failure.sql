-- uses: cleaned_systems
SELECT date_processed::DATE AS report_date, product_version_id, c.os_name, c.os_version, count(*) AS report_count,
    sum(coalesce(uptime, 0))::BIGINT AS uptime_sum, avg(coalesce(uptime, 0)) AS mean_uptime
FROM reports
JOIN cleaned_systems c USING (uuid)
JOIN product_versions ON origin = 'manual' AND product_name = product AND version_string = version
WHERE NOT ignored AND report_date BETWEEN start_date AND start_date + 60
GROUP BY ALL
