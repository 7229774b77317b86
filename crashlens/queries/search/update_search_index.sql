-- uses: report_terms
SELECT field_name, term, product, version, count(*) AS report_count, min(date_processed)::DATE AS first_date,
    max(date_processed)::DATE AS last_date, first(uuid ORDER BY date_processed DESC, uuid) AS latest_uuid
FROM report_terms
GROUP BY ALL
