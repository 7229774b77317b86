-- uses: daily_signature_counts
WITH ends AS (
    SELECT product_version_id, max(report_date) AS period_end
    FROM daily_signature_counts
    WHERE report_date <= '2024-03-31'
    GROUP BY ALL
), sums AS (
    SELECT product_version_id, period_end, report_date > period_end - 7 AS is_current, signature,
        sum(report_count)::BIGINT AS crash_count
    FROM daily_signature_counts
    JOIN ends USING (product_version_id)
    WHERE report_date BETWEEN period_end - 13 AND period_end
    GROUP BY ALL
), lists AS (
    SELECT *, (row_number() OVER (one_list ORDER BY crash_count DESC, signature) - 1)::INT AS place,
        crash_count / sum(crash_count) OVER one_list AS part
    FROM sums
    WINDOW one_list AS (PARTITION BY product_version_id, is_current)
    QUALIFY place < 100
)
SELECT product_version_id, signature, c.period_end, c.crash_count, c.place AS current_rank, c.part AS current_share,
    p.place AS previous_rank, p.part AS previous_share, p.place - c.place AS rank_change,
        c.part - p.part AS share_change,
    CASE
        WHEN rank_change IS NULL THEN 'new' WHEN rank_change >= 5 THEN 'up' WHEN rank_change <= -5 THEN 'down'
        ELSE 'static'
    END AS trend
FROM (FROM lists WHERE is_current) c
LEFT JOIN (FROM lists WHERE NOT is_current) p USING (product_version_id, signature)
