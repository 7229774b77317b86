-- uses: resolve_report_versions, visible_reports
WITH counted AS (
    SELECT uuid, report_date, product_version_id
    FROM resolve_report_versions
    JOIN product_versions USING (product_version_id)
    JOIN reports USING (uuid)
    WHERE report_date BETWEEN start_date AND end_date
        AND coalesce(lower(release_channel), '') NOT IN ('nightly', 'aurora')
    UNION ALL
    SELECT uuid, report_date, product_version_id FROM visible_reports
), coded AS (
    SELECT report_date, product_version_id, os_short, hangid,
        CASE
            WHEN lower(process_type) = 'content' THEN 'T'
            WHEN lower(process_type) = 'plugin' THEN if(hangid IS NULL, 'P', 'p')
            WHEN process_type IS NULL AND hangid IS NOT NULL THEN 'c'
            ELSE 'C'
        END AS crash_code
    FROM counted
    JOIN reports USING (uuid)
    JOIN (VALUES ('Win'), ('Mac'), ('Lin')) AS systems(os_short) ON lower(os_short) = lower(left(os_name, 3))
)
SELECT report_date, product_version_id, os_short, crash_code, count(*) AS crash_count FROM coded GROUP BY ALL
UNION ALL
SELECT report_date, product_version_id, os_short, 'H', count(DISTINCT hangid) FROM coded WHERE hangid IS NOT NULL
GROUP BY ALL
