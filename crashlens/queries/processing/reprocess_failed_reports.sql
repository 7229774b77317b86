-- uses: process_crashes
WITH marked AS (
    SELECT r.uuid, r AS before, p AS after,
        CASE
            WHEN r.success OR r.date_processed <= '2024-03-06' OR r.date_processed >= '2024-03-31 23:30:00'
                THEN 'untouched'
            WHEN p.uuid IS NULL THEN 'no_source'
            ELSE 'replaced'
        END AS outcome
    FROM reports r
    LEFT JOIN process_crashes p ON p.uuid = r.uuid
)
SELECT uuid, outcome, after.signature, after.os_name, after.uptime, after.success FROM marked WHERE outcome = 'replaced'
UNION ALL
SELECT uuid, outcome, before.signature, before.os_name, before.uptime, before.success FROM marked
WHERE outcome <> 'replaced'
