-- uses: find_duplicate_reports
WITH RECURSIVE walk AS (
    SELECT uuid, uuid AS reached, duplicate_of AS onward, 0 AS hops FROM find_duplicate_reports
    UNION ALL
    SELECT w.uuid, d.uuid, d.duplicate_of, hops + 1
    FROM walk w
    JOIN find_duplicate_reports d ON d.uuid = w.onward AND w.reached <> w.onward
)
SELECT uuid, reached AS root_uuid, hops, count(*) OVER (PARTITION BY reached) AS incident_size
FROM walk
WHERE reached = onward
