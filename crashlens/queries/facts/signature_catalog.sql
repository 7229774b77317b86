-- uses: resolve_report_versions, version_order, sync_bug_links
WITH seen AS (
    SELECT coalesce(signature, '') AS signature, product_version_id, min(date_processed) AS earliest,
        min(CASE WHEN regexp_full_match(build, '[0-9]{1,18}') THEN build::BIGINT END) AS lowest
    FROM resolve_report_versions
    JOIN reports USING (uuid)
    GROUP BY ALL
), per_product AS (
    SELECT signature, product_name, min(earliest) AS first_report, count(*)::INT AS version_count,
        list(version_string ORDER BY sort_key NULLS FIRST, beta_number NULLS LAST, version_string) AS version_list,
        min(min(earliest)) OVER (PARTITION BY signature) AS overall_first_report,
        min(min(lowest)) OVER (PARTITION BY signature) AS first_build
    FROM seen
    JOIN product_versions USING (product_version_id)
    LEFT JOIN version_order ON version = release_version
    GROUP BY signature, product_name
)
SELECT p.*, coalesce(len(ids), 0)::INT AS bug_count, coalesce(ids, []) AS bug_ids
FROM per_product p
LEFT JOIN (SELECT signature, list(bug_id ORDER BY bug_id) AS ids FROM sync_bug_links GROUP BY ALL) USING (signature)
