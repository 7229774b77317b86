-- uses: derived_signatures
SELECT r.signature AS old_signature, d.signature AS new_signature, count(*) AS report_count,
    min(date_processed) AS first_report
FROM reports r
JOIN derived_signatures d ON d.uuid = r.uuid AND d.source = 'report'
WHERE r.signature IS DISTINCT FROM d.signature
GROUP BY ALL
