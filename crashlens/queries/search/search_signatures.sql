SELECT (row_number() OVER (ORDER BY count(*) DESC, signature NULLS LAST))::INT AS list_position, signature,
    count(*) AS crash_count, count(*) FILTER (os_name = 'Windows NT') AS win_count,
    count(*) FILTER (os_name = 'Mac OS X') AS mac_count, count(*) FILTER (os_name = 'Linux') AS linux_count,
    count(hangid) AS hang_count, count(process_type) AS plugin_count, count(*) OVER () AS total_signatures
FROM reports
WHERE product = 'Quillon' AND date_processed BETWEEN '2024-03-25' AND '2024-04-01'
GROUP BY signature
QUALIFY list_position <= 100
