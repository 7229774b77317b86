-- uses: update_product_versions
SELECT v.* REPLACE (
    list_concat(builds, list_transform(build_ids, lambda id: {build_id: id, platform: ''})) AS builds
)
FROM main.product_versions v
LEFT JOIN feed_versions f ON origin = 'feed' AND f.product_name = v.product_name AND f.version_string = v.version_string
UNION ALL BY NAME
SELECT * EXCLUDE (build_ids), 'feed' AS origin,
    (SELECT coalesce(max(product_version_id), 0) FROM main.product_versions)
        + row_number() OVER (ORDER BY product_name, version_string) AS product_version_id,
    list_transform(build_ids, lambda id: {build_id: id, platform: ''}) AS builds
FROM update_product_versions
