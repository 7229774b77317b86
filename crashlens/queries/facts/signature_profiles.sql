WITH totals AS (
    SELECT signature, count(*) AS crash_count, count(*) FILTER (os_name = 'Windows NT') AS win_count,
        count(*) FILTER (os_name = 'Mac OS X') AS mac_count, count(*) FILTER (os_name = 'Linux') AS linux_count
    FROM reports
    GROUP BY ALL
), top AS (
    SELECT signature, product, version, count(*) AS reports
    FROM reports
    GROUP BY signature, product, version
    QUALIFY row_number() OVER (PARTITION BY signature ORDER BY count(*) DESC, product, version) = 1
)
SELECT totals.*,
    CASE greatest(win_count, mac_count, linux_count)
        WHEN 0 THEN NULL WHEN win_count THEN 'Windows NT' WHEN mac_count THEN 'Mac OS X' ELSE 'Linux'
    END AS dominant_os,
    product AS top_product, version AS top_version, reports AS top_version_count
FROM totals
JOIN top ON top.signature IS NOT DISTINCT FROM totals.signature
