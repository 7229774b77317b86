SELECT product, version, count(*) AS crash_count,
    CASE
        WHEN regexp_full_match(version, '[0-9]+(\.[0-9]+)+') THEN 'major'
        WHEN regexp_full_match(version, '[0-9]+(\.[0-9]+)+[ab][0-9]*') THEN 'development'
        WHEN regexp_full_match(version, '[0-9]+(\.[0-9]+)+([ab][0-9]*)?pre') THEN 'milestone'
    END AS release_class,
    (
        SELECT branch FROM product_versions WHERE origin = 'manual' AND product_name = product
        ORDER BY product_version_id DESC LIMIT 1
    ) AS branch
FROM reports
WHERE date_processed >= '2024-03-25' AND date_processed < '2024-04-01'
    AND NOT EXISTS (FROM product_versions WHERE product_name = product AND version IN (version_string, release_version))
GROUP BY product, version
