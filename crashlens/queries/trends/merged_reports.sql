-- uses: process_crashes
SELECT row_number() OVER () AS report_id, *
FROM (
    SELECT p.uuid, p.date_processed, p.product, p.version, p.build, n.release_channel, p.hangid, p.process_type,
        p.os_name, p.signature, true AS is_fresh
    FROM process_crashes p
    JOIN normalize_reports n USING (uuid)
    UNION ALL
    SELECT uuid, date_processed, product, version, build, release_channel, hangid, process_type, os_name, signature,
        false
    FROM reports
    WHERE uuid NOT IN (SELECT uuid FROM process_crashes)
)
