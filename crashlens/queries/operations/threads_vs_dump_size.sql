-- uses: stored_crashes, stack_frames
SELECT coalesce(threads, 0)::INT AS thread_count, count(*) AS crash_count, min(dump_bytes) AS min_bytes,
    max(dump_bytes) AS max_bytes, avg(dump_bytes) AS mean_bytes
FROM stored_crashes
JOIN stack_dumps USING (uuid)
LEFT JOIN (
    SELECT uuid, count(DISTINCT thread_num) AS threads FROM stack_frames WHERE source = 'walker' GROUP BY ALL
) USING (uuid)
WHERE dump_bytes IS NOT NULL
GROUP BY ALL
