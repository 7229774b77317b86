-- uses: refresh_url_facts
SELECT f.*, site_domain, site_rank,
    CASE
        WHEN starts_with(url, 'file') THEN 'local_file_detected_BLOCKED'
        WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'non_http_url_detected_BLOCKED'
        WHEN contains(url_domain, '@') THEN 'username_detected_BLOCKED'
        ELSE url
    END AS shown_url
FROM refresh_url_facts f
LEFT JOIN (
    SELECT url_domain, site_domain, site_rank
    FROM (SELECT DISTINCT url_domain FROM refresh_url_facts)
    JOIN top_sites ON ends_with('.' || url_domain, '.' || site_domain)
    QUALIFY row_number() OVER (PARTITION BY url_domain ORDER BY len(site_domain) DESC) = 1
) USING (url_domain)
WHERE report_date BETWEEN '2024-03-18' AND '2024-03-31'
