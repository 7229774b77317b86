-- uses: recent_url_facts
WITH sums AS (
    SELECT product_version_id, url_domain, url, shown_url, signature, sum(crash_count)::BIGINT AS crash_count
    FROM recent_url_facts
    GROUP BY ALL
), lists AS (
    SELECT *, 'urls' AS list_name,
        row_number() OVER (PARTITION BY product_version_id, url_domain ORDER BY crash_count DESC, url) AS place
    FROM sums WHERE signature IS NULL
    UNION ALL
    SELECT *, 'signatures', row_number() OVER (PARTITION BY product_version_id, url ORDER BY crash_count DESC,
        signature)
    FROM sums WHERE signature IS NOT NULL
)
SELECT product_version_id, list_name,
    CASE
        WHEN contains(url_domain, '@') THEN 'username_detected_BLOCKED'
        WHEN NOT contains(url_domain, '.') THEN 'invalid_domain_detected_BLOCKED'
        ELSE url_domain
    END AS shown_domain,
    shown_url, signature, place::INT AS list_position, crash_count
FROM lists
WHERE place <= 50
