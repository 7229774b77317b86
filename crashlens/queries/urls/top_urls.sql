-- uses: recent_url_facts
SELECT product_version_id,
    (row_number() OVER (PARTITION BY product_version_id ORDER BY sum(crash_count) DESC, url))::INT AS list_position,
    shown_url, sum(crash_count)::BIGINT AS crash_count, site_rank
FROM recent_url_facts
WHERE signature IS NULL
GROUP BY product_version_id, url, shown_url, site_rank
QUALIFY list_position <= 100
