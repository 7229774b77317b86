-- uses: cleaned_systems
SELECT r.* EXCLUDE (os_name, os_version), c.os_name, c.os_version, date_processed::DATE AS report_date,
    product_version_id
FROM reports r
JOIN cleaned_systems c USING (uuid)
JOIN product_versions ON origin = 'manual' AND product_name = product AND version_string = version
WHERE NOT ignored AND report_date BETWEEN start_date AND end_date
