-- uses: daily_signature_counts
WITH sums AS (
    SELECT report_date, ranking_level, product_version_id, signature,
        if(ranking_level IN ('process_type', 'both'), process_type, NULL) AS process_type,
        if(ranking_level IN ('channel', 'both'), channel, NULL) AS channel, sum(report_count)::BIGINT AS report_count
    FROM daily_signature_counts, (VALUES ('all'), ('process_type'), ('channel'), ('both')) AS levels(ranking_level)
    GROUP BY ALL
)
SELECT *, (dense_rank() OVER (one_ranking ORDER BY report_count DESC))::INT AS daily_rank,
    (sum(report_count) OVER one_ranking)::BIGINT AS total_reports
FROM sums
WINDOW one_ranking AS (PARTITION BY report_date, ranking_level)
