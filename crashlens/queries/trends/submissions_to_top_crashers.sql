-- uses: merged_reports as reports, top_crasher_trends
SELECT product_version_id, signature, period_end, crash_count, current_rank, previous_rank, trend,
    (
        SELECT count(*)
        FROM resolve_report_versions v
        JOIN reports r USING (uuid)
        WHERE r.is_fresh AND v.product_version_id = t.product_version_id AND coalesce(r.signature, '') = t.signature
            AND v.report_date BETWEEN t.period_end - 6 AND t.period_end
    ) AS fresh_count
FROM top_crasher_trends t
