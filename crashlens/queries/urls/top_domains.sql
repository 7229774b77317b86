-- uses: recent_url_facts
WITH sums AS (
    SELECT product_version_id, list_name, if(list_name = 'site', site_domain, url_domain) AS name, site_rank,
        sum(crash_count)::BIGINT AS crash_count
    FROM recent_url_facts, (VALUES ('domain'), ('site')) AS lists(list_name)
    WHERE signature IS NULL AND name IS NOT NULL
    GROUP BY ALL
)
SELECT product_version_id, list_name,
    (row_number() OVER (PARTITION BY product_version_id, list_name ORDER BY crash_count DESC, name))::INT
        AS list_position,
    CASE
        WHEN contains(name, '@') THEN 'username_detected_BLOCKED'
        WHEN NOT contains(name, '.') THEN 'invalid_domain_detected_BLOCKED'
        ELSE name
    END AS shown_domain,
    crash_count, site_rank
FROM sums
QUALIFY list_position <= 100
