-- uses: daily_signature_counts
WITH counts AS (
    SELECT product_name, report_date, signature, sum(report_count)::BIGINT AS crash_count
    FROM daily_signature_counts
    JOIN product_versions USING (product_version_id)
    GROUP BY ALL
), sums AS (
    SELECT c.product_name, c.report_date, c.signature, c.crash_count,
        sum(if(o.report_date = c.report_date, o.crash_count, 0))::BIGINT AS day_total,
        sum(if(o.report_date < c.report_date AND o.signature = c.signature, o.crash_count, 0))::BIGINT
            AS baseline_count,
        sum(if(o.report_date < c.report_date, o.crash_count, 0))::BIGINT AS baseline_total
    FROM counts c
    JOIN counts o ON o.product_name = c.product_name AND o.report_date BETWEEN c.report_date - 7 AND c.report_date
    GROUP BY ALL
), judged AS (
    SELECT *, day_total * baseline_count / nullif(baseline_total, 0) AS expected_count,
        baseline_total > 0 AND crash_count >= 10 AND crash_count * baseline_total >= 3 * day_total * baseline_count
            AS is_spike
    FROM sums
), runs AS (
    SELECT *,
        report_date - (row_number() OVER (PARTITION BY product_name, signature, is_spike ORDER BY report_date))::INT
            AS run
    FROM judged
)
SELECT * EXCLUDE (run),
    if(is_spike, min(report_date) OVER (PARTITION BY product_name, signature, is_spike, run), NULL) AS spike_start
FROM runs
