-- uses: build_signature_windows
WITH counts AS (
    SELECT product_version_id, signature, to_timestamp(ceil(epoch(window_end) / 43200) * 43200) AS bucket_end,
        sum(crash_count)::BIGINT AS crashes
    FROM build_signature_windows
    WHERE window_end > '2024-03-25' AND window_end <= '2024-04-01'
    GROUP BY ALL
), grid AS (
    SELECT *
    FROM (SELECT DISTINCT product_version_id, signature FROM counts)
    JOIN (SELECT product_version_id, bucket_end, sum(crashes)::BIGINT AS bucket_total FROM counts GROUP BY ALL)
        USING (product_version_id)
)
SELECT g.product_version_id, g.signature, g.bucket_end, coalesce(crashes, 0) AS crash_count, bucket_total,
    crash_count / bucket_total AS crash_share
FROM grid g
LEFT JOIN counts c ON c.product_version_id = g.product_version_id AND c.bucket_end = g.bucket_end
    AND c.signature IS NOT DISTINCT FROM g.signature
