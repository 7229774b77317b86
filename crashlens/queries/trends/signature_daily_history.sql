-- uses: daily_signature_counts
SELECT signature, report_date, sum(report_count)::BIGINT AS crash_count,
    sum(report_count) / sum(sum(report_count)) OVER (PARTITION BY signature) AS crash_share,
    (row_number() OVER (PARTITION BY signature ORDER BY report_date DESC))::INT AS list_position
FROM daily_signature_counts
WHERE report_date BETWEEN '2024-03-04' AND '2024-03-31'
GROUP BY signature, report_date
