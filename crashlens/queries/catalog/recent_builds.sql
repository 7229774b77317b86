-- uses: scrape_nightly_builds
SELECT product, version, platform, build_id, platform_changeset, first_fetched,
    (row_number() OVER (PARTITION BY product ORDER BY first_fetched DESC, version, platform, build_id))::INT
        AS list_position
FROM scrape_nightly_builds
WHERE first_fetched BETWEEN '2024-03-25' AND '2024-04-01'
