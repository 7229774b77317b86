-- uses: listing_links
WITH last_builds AS (
    SELECT * FROM listing_links
    WHERE regexp_full_match(link, 'build[0-9]+/')
    QUALIFY row_number() OVER (PARTITION BY run_id, listing ORDER BY try_cast(link[6:-2] AS HUGEINT) DESC) = 1
)
SELECT DISTINCT split_part(c.listing, '/', 1) AS folder, regexp_extract(c.link, '^[0-9.]+') AS version,
    if(contains(c.link, 'b'), 'Beta', 'Release') AS build_type,
    try_cast(regexp_extract(c.link, 'b([0-9]+)', 1) AS INT) AS beta_number, split_part(i.link, '_', 1) AS platform,
    regexp_extract(f.body, '[0-9]+')::BIGINT AS build_id
FROM listing_links c
JOIN last_builds b ON b.run_id = c.run_id AND b.listing = c.target
JOIN listing_links i ON i.run_id = c.run_id AND i.listing = b.target
JOIN build_files f ON f.run_id = c.run_id AND f.file_path = i.target
WHERE regexp_full_match(c.listing, '[^/]+/candidates/')
    AND regexp_full_match(c.link, '[0-9.]+(b[0-9]{1,9})?-candidates/')
    AND regexp_full_match(i.link, '(linux|linux64|macosx|macosx64|win32|android)_info\.txt')
    AND regexp_matches(f.body, '^[[:space:]]*buildID=[0-9]{1,18}([[:space:]]|$)')
