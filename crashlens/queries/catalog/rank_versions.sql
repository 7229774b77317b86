-- uses: version_order
SELECT product, version,
    if(sort_key IS NULL, NULL, dense_rank() OVER (PARTITION BY product ORDER BY sort_key))::INT AS version_rank,
    sort_key BETWEEN (SELECT sort_key FROM version_order WHERE version = '4.0')
        AND (SELECT sort_key FROM version_order WHERE version = '11.0') AS in_range
FROM (SELECT product, version FROM reports UNION SELECT product_name, version_string FROM product_versions)
LEFT JOIN version_order USING (version)
