WITH marked(table_name, day, copied) AS (
    SELECT 'reports', date_processed::DATE, date_processed >= '2024-03-18' FROM reports
    UNION ALL SELECT 'raw_adu', adu_date, adu_date >= '2024-03-18' FROM raw_adu
    UNION ALL
    SELECT 'processor_jobs', queued_at::DATE, uuid IN (SELECT uuid FROM reports WHERE date_processed >= '2024-03-18')
    FROM processor_jobs
    UNION ALL SELECT 'product_versions', NULL, true FROM product_versions
    UNION ALL SELECT 'top_sites', NULL, true FROM top_sites
    UNION ALL SELECT 'lookups', NULL, true FROM lookups
)
SELECT table_name, count(marked.table_name) AS source_rows, count(*) FILTER (copied) AS extracted_rows,
    min(day) FILTER (copied) AS first_date, max(day) FILTER (copied) AS last_date
FROM unnest(['reports', 'raw_adu', 'processor_jobs', 'product_versions', 'top_sites', 'lookups']) AS names(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY ALL
