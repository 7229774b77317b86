WITH canonical AS (
    SELECT *,
        CASE
            WHEN release_channel ILIKE 'beta' THEN 'Beta'
            WHEN release_channel ILIKE 'aurora' THEN 'Aurora'
            WHEN release_channel ILIKE 'nightly%' THEN 'Nightly'
            ELSE 'Release'
        END AS channel,
        CASE
            WHEN os_name ILIKE 'windows%' THEN 'Windows'
            WHEN os_name ILIKE 'mac%' THEN 'Mac OS X'
            WHEN os_name ILIKE 'linux%' THEN 'Linux'
            ELSE os_name
        END AS os_family,
        CASE WHEN regexp_full_match(build, '[0-9]{1,18}') THEN build::BIGINT END AS build_number
    FROM reports
)
SELECT uuid, date_processed::DATE AS report_date, channel, os_family, product_version_id, product_name, version_string
FROM canonical
JOIN product_versions ON origin = 'feed' AND lower(product_name) = lower(product)
    AND lower(release_version) = lower(version)
WHERE if(
    channel = 'Beta',
    build_type = 'Beta' AND list_contains(list_transform(builds, lambda b: b.build_id), build_number),
    build_type <> 'Beta'
)
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY product_version_id) = 1
