-- uses: feed_versions
FROM feed_versions ANTI JOIN (FROM product_versions WHERE origin = 'feed') USING (product_name, version_string)
