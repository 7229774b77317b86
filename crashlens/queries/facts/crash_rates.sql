-- uses: crash_cells
WITH totals AS (
    SELECT product_version_id, report_date, os_short, sum(crash_count)::BIGINT AS crash_count,
        sum(user_count)::BIGINT AS user_count, sum(crash_count / sample_fraction) AS scaled_crashes
    FROM crash_cells
    GROUP BY product_version_id, CUBE (report_date, os_short)
)
SELECT *, if(user_count > 0, 100 * scaled_crashes / user_count, 0) AS crashes_per_100_users FROM totals
