-- uses: find_duplicate_reports
SELECT uuid, signature,
    (row_number() OVER (PARTITION BY signature ORDER BY r.date_processed DESC, uuid))::INT AS list_position,
    r.date_processed, product, version, client_crash_date - to_seconds(install_age) AS install_time, duplicate_of,
    count(*) OVER (PARTITION BY signature) AS total_reports
FROM reports r
LEFT JOIN find_duplicate_reports USING (uuid)
QUALIFY list_position <= 100
