-- uses: payload_sizes
SELECT crash_date, product, version, payload, count(*) AS crash_count, median(bytes) AS median_bytes,
    sum(bytes)::BIGINT AS total_bytes
FROM payload_sizes
WHERE crash_date IS NOT NULL
GROUP BY ALL
