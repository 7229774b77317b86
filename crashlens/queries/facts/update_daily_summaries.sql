-- uses: enlarged_catalog as product_versions, daily_signature_counts, daily_crash_counts, daily_active_users
WITH figures AS (
    SELECT report_date AS summary_date, 1 AS signature_rows, report_count AS report_total FROM daily_signature_counts
    UNION ALL BY NAME
    SELECT report_date AS summary_date, 1 AS crash_rows, crash_count AS crash_total FROM daily_crash_counts
    UNION ALL BY NAME
    SELECT adu_date AS summary_date, 1 AS user_rows, user_count AS user_total FROM daily_active_users
    UNION ALL BY NAME
    SELECT min(report_date) AS summary_date, 1 AS new_signatures FROM daily_signature_counts GROUP BY signature
)
SELECT summary_date, coalesce(sum(COLUMNS(* EXCLUDE (summary_date))), 0)::BIGINT AS '\0'
FROM figures
GROUP BY summary_date
