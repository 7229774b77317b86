SELECT signature, product_version_id, os_name, build, min(date_processed) AS first_report
FROM reports
JOIN product_versions ON origin = 'manual' AND product_name = product AND version_string = version
WHERE signature IS NOT NULL AND os_name IS NOT NULL AND build IS NOT NULL
GROUP BY ALL
