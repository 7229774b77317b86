-- uses: report_components
WITH items AS (
    FROM report_components
    UNION SELECT uuid, kind, item, NULL FROM report_components
    UNION SELECT uuid, 'crash', NULL, NULL FROM reports
), grouped AS (
    SELECT *, date_processed::DATE AS report_date,
        if(trim(signature, e' \t\n\r\f\x0b') <> '', signature || '|' || coalesce(reason, 'null'), '(no signature)')
            AS crash_group
    FROM reports
    WHERE os_name IS NOT NULL
)
SELECT report_date, product, version, os_name, crash_group, kind, item, item_version, count(*) AS crash_count
FROM grouped
JOIN items USING (uuid)
GROUP BY report_date, product, version, os_name, kind, item, item_version, ROLLUP (crash_group)
