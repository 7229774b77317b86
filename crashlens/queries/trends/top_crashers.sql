-- uses: daily_signature_counts
WITH sums AS (
    SELECT product_version_id, kind, signature, sum(report_count)::BIGINT AS crash_count,
        sum(win_count)::BIGINT AS win_count, sum(mac_count)::BIGINT AS mac_count,
            sum(linux_count)::BIGINT AS linux_count,
        sum(hang_count)::BIGINT AS hang_count,
            sum(if(process_type ILIKE 'plugin', report_count, 0))::BIGINT AS plugin_count
    FROM (SELECT *, lower(process_type) AS kind FROM daily_signature_counts)
    WHERE report_date BETWEEN '2024-03-04' AND '2024-03-31'
    GROUP BY product_version_id, signature, ROLLUP (kind)
)
SELECT product_version_id, kind AS process_type, signature,
    (row_number() OVER (one_list ORDER BY crash_count DESC, signature) - 1)::INT AS current_rank,
    crash_count, win_count, mac_count, linux_count, hang_count, plugin_count,
    crash_count / sum(crash_count) OVER one_list AS crash_share,
    CASE greatest(win_count, mac_count, linux_count)
        WHEN win_count THEN 'Windows' WHEN mac_count THEN 'Mac OS X' ELSE 'Linux'
    END AS dominant_os
FROM sums
WINDOW one_list AS (PARTITION BY product_version_id, kind)
QUALIFY current_rank < 100
