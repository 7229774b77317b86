-- uses: dated_crashes
SELECT crash_date, grouping(product) = 1 AS is_total, product, version, count(*) AS submitted,
    count(*) FILTER (lower(form ->> 'ProcessType') = 'plugin') AS plugin_crashes,
    count(*) FILTER (trim(form ->> 'HangID', e' \t\n\r\f\x0b') <> '') AS hangs,
    count(*) FILTER (uuid IN (SELECT uuid FROM reports)) AS processed
FROM dated_crashes
WHERE crash_date IS NOT NULL
GROUP BY GROUPING SETS ((crash_date, product, version), (crash_date))
