-- uses: scrape_release_builds
WITH maintained AS (
    SELECT title AS product_name, b.*,
        list_transform(
            [version, entry_version],
            lambda v: string_split(nullif(regexp_extract(v, '^[0-9]+\.[0-9]+'), ''), '.')::HUGEINT[]
        ) AS numbers
    FROM scrape_release_builds b
    JOIN lookups ON kind = 'product' AND entry = folder AND title IS NOT NULL
), named AS (
    SELECT product_name, concat(version, 'b' || beta_number) AS version_string, version, build_type, beta_number,
        build_id
    FROM maintained WHERE numbers[1] >= numbers[2]
    UNION ALL
    SELECT product_name, version || '(beta)', version, 'Beta', 999, build_id
    FROM maintained WHERE numbers[1] >= numbers[2] AND build_type = 'Release'
)
SELECT product_name, version_string, version AS release_version, build_type, beta_number,
    try_strptime(regexp_extract(min(build_id)::VARCHAR, '^[0-9]{8}'), '%Y%m%d')::DATE AS start_date,
    start_date + if(build_type = 'Release', 126, 63) AS end_date, list_sort(list(DISTINCT build_id)) AS build_ids
FROM named
GROUP BY product_name, version_string, version, build_type, beta_number
