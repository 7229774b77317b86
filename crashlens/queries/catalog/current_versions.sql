-- uses: version_order
WITH merged AS (
    SELECT *, coalesce(DATE '2024-03-31' BETWEEN start_date AND end_date, false) AS is_current
    FROM product_versions v
    LEFT JOIN version_order ON version = release_version
    WHERE origin = 'feed' OR origin = 'manual' AND NOT EXISTS (
        FROM product_versions f
        WHERE f.origin = 'feed' AND f.product_name = v.product_name AND f.release_version = v.release_version
    )
)
SELECT product_version_id, origin, product_name, version_string, throttle,
    coalesce(list_sort(list_distinct(list_transform(builds, lambda b: b.build_id))), []) AS build_ids, is_current,
    is_current AND if(
        bool_or(is_current AND featured) OVER (PARTITION BY product_name),
        featured IS TRUE,
        build_type IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY product_name, build_type
            ORDER BY is_current DESC, sort_key DESC NULLS LAST, beta_number DESC NULLS FIRST, product_version_id DESC
        )
    ) AS is_featured
FROM merged
