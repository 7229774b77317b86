-- uses: refresh_url_facts, build_signature_windows
WITH marked(table_name, row_date, expired) AS (
    SELECT 'reports', date_processed::DATE, DATE '2024-05-15' - date_trunc('week', date_processed)::DATE > 62
    FROM reports
    UNION ALL
    SELECT 'raw_adu', adu_date, DATE '2024-05-15' - adu_date > 60 FROM raw_adu
    UNION ALL
    SELECT 'url_facts', report_date, DATE '2024-05-15' - report_date > 60 FROM refresh_url_facts
    UNION ALL
    SELECT 'signature_windows', window_end::DATE, window_end < (least(DATE '2024-05-15', end_date) - 56)::TIMESTAMPTZ
    FROM build_signature_windows JOIN product_versions USING (product_version_id)
)
SELECT table_name, row_date, count(*) AS rows_before, count(*) FILTER (expired IS NOT TRUE) AS rows_kept
FROM marked
GROUP BY ALL
