WITH live AS (
    SELECT *
    FROM (SELECT DISTINCT adu_date FROM raw_adu)
    JOIN product_versions ON adu_date BETWEEN start_date - (origin = 'manual')::INT AND end_date + 1
), usage AS (
    SELECT *,
        CASE
            WHEN product_os_platform ILIKE 'windows%' THEN 'Windows'
            WHEN product_os_platform ILIKE 'mac%' THEN 'Mac OS X'
            WHEN product_os_platform ILIKE 'linux%' THEN 'Linux'
            ELSE 'Unknown'
        END AS os_family,
        CASE WHEN regexp_full_match(build, '[0-9]{1,18}') THEN build::BIGINT END AS build_number
    FROM raw_adu
), matched AS (
    SELECT v.adu_date, product_version_id, os_family, sum(coalesce(adu_count, 0))::BIGINT AS user_count
    FROM live v
    JOIN usage u ON u.adu_date = v.adu_date AND lower(u.product_name) = lower(v.product_name)
        AND lower(product_version) = lower(release_version)
    WHERE origin = 'manual'
        OR origin = 'feed' AND build_type = 'Release' AND lower(build_channel) = 'release'
        OR origin = 'feed' AND build_type = 'Beta' AND lower(build_channel) = 'beta' AND os_family <> 'Unknown'
            AND list_contains(list_transform(builds, lambda b: b.build_id), build_number)
    GROUP BY ALL
)
SELECT * FROM matched
UNION ALL
SELECT adu_date, product_version_id, 'Unknown', 0
FROM live
ANTI JOIN matched USING (adu_date, product_version_id)
WHERE origin = 'manual' OR origin = 'feed' AND build_type = 'Release'
