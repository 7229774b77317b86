-- uses: visible_reports, cleaned_urls
WITH located AS (
    SELECT report_date, product_version_id, os_name, os_version, c.url, url_domain, signature
    FROM visible_reports
    JOIN cleaned_urls c USING (uuid)
), chosen AS (
    FROM located
    SEMI JOIN (
        SELECT report_date, url FROM located GROUP BY report_date, url
        QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY count(*) DESC, url) <= 500
    ) USING (report_date, url)
)
SELECT *, count(*) AS crash_count FROM chosen WHERE signature <> '' GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (signature), NULL, count(*) FROM chosen GROUP BY ALL
