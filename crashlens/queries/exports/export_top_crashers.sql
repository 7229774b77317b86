-- uses: top_crasher_trends, signature_catalog
SELECT product_version_id, current_rank, coalesce(rank_change::VARCHAR, 'new') AS rank_change, current_share,
    previous_share, replace(replace(signature, ',', ' '), '"', '&quot;') AS signature, crash_count,
    sum(win_count)::BIGINT AS win_count, sum(mac_count)::BIGINT AS mac_count, sum(linux_count)::BIGINT AS linux_count,
    version_count, array_to_string(version_list, '; ') AS versions
FROM top_crasher_trends
JOIN daily_signature_counts USING (product_version_id, signature)
JOIN product_versions USING (product_version_id)
JOIN signature_catalog USING (signature, product_name)
WHERE report_date BETWEEN period_end - 6 AND period_end
GROUP BY ALL
