-- uses: resolve_report_versions
SELECT report_date, product_version_id, coalesce(signature, '') AS signature,
    coalesce(nullif(process_type, ''), 'Browser') AS process_type, channel, count(*) AS report_count,
    count(*) FILTER (os_family = 'Windows') AS win_count, count(*) FILTER (os_family = 'Mac OS X') AS mac_count,
    count(*) FILTER (os_family = 'Linux') AS linux_count, count(hangid) AS hang_count
FROM resolve_report_versions
JOIN reports USING (uuid)
GROUP BY ALL
