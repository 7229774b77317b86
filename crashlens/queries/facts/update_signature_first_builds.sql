SELECT signature, product_version_id, os_name, min(date_processed) AS first_report,
    min(CASE WHEN regexp_full_match(build, '[0-9]{1,18}') THEN build::BIGINT END) AS first_build,
    count(DISTINCT build) AS build_count
FROM reports
JOIN product_versions ON origin = 'manual' AND product_name = product AND version_string = version
WHERE signature IS NOT NULL AND os_name IS NOT NULL AND build IS NOT NULL
GROUP BY ALL
