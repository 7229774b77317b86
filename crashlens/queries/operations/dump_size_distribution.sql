-- uses: payload_sizes
WITH sorted AS (
    SELECT payload, count(*) AS n, list(bytes ORDER BY bytes) AS sizes FROM payload_sizes GROUP BY ALL
), interpolated AS (
    SELECT *, list_transform(
        list_transform([1, 2, 3], lambda quarter: least(greatest(quarter * (n + 1) / 4, 1), n)),
        lambda p: sizes[floor(p)::BIGINT] + (p - floor(p)) * (sizes[ceil(p)::BIGINT] - sizes[floor(p)::BIGINT])
    ) AS q
    FROM sorted
)
SELECT payload, n AS crash_count, sizes[1] AS min_bytes, sizes[-1] AS max_bytes, list_avg(sizes) AS mean_bytes,
    q[1] AS q1_bytes, q[2] AS median_bytes, q[3] AS q3_bytes, list_sum(sizes)::BIGINT AS total_bytes
FROM interpolated
