-- uses: report_components
SELECT lower(item) AS feature, (row_number() OVER (ORDER BY lower(item)))::INT AS feature_id,
    count(DISTINCT uuid) AS crash_count
FROM report_components
GROUP BY lower(item)
