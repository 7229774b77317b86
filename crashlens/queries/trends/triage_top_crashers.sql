-- uses: top_crasher_trends, find_duplicate_reports, bugs_for_signatures, interesting_modules
SELECT product_version_id, signature, current_rank, crash_count, trend,
    (
        SELECT count(*)
        FROM find_duplicate_reports JOIN resolve_report_versions m USING (uuid) JOIN reports r USING (uuid)
        WHERE uuid <> duplicate_of AND m.product_version_id = t.product_version_id
            AND coalesce(r.signature, '') = t.signature AND report_date BETWEEN period_end - 6 AND period_end
    ) AS duplicate_count,
    (SELECT count(*) FROM bugs_for_signatures b WHERE b.signature = t.signature AND is_open) AS open_bugs,
    (SELECT count(*) FROM bugs_for_signatures b WHERE b.signature = t.signature AND NOT is_open) AS closed_bugs,
    (
        SELECT module_file FROM interesting_modules
        WHERE product = product_name AND version = release_version AND contains(crash_group, '|')
            AND regexp_replace(crash_group, '\|[^|]*$', '') = t.signature
        ORDER BY (group_with * os_total - os_with * group_total) / (group_total * os_total) DESC, module_file
        LIMIT 1
    ) AS suspect_module
FROM top_crasher_trends t
JOIN product_versions USING (product_version_id)
