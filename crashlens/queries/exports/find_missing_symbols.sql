-- uses: stack_modules, stack_frames, stack_headers
WITH first_modules AS (
    FROM stack_modules QUALIFY row_number() OVER (PARTITION BY source, uuid, module_file ORDER BY module_index) = 1
), frames AS (
    SELECT module_file, debug_file, debug_id, uuid, signature, date_processed, function_name IS NULL AS unnamed,
        frame_num = 0 AND thread_num = crashing_thread AS on_top
    FROM stack_frames
    JOIN first_modules USING (source, uuid, module_file)
    JOIN stack_headers USING (source, uuid)
    JOIN reports USING (uuid)
    WHERE source = 'report'
)
SELECT module_file, debug_file, debug_id, count(*) AS frame_count, count(*) FILTER (unnamed) AS unnamed_frames,
    count(DISTINCT uuid) FILTER (unnamed) AS crash_count, count(DISTINCT signature) FILTER (unnamed) AS signature_count,
    min(date_processed) FILTER (unnamed) AS first_seen,
    count(DISTINCT uuid) FILTER (unnamed AND on_top) AS top_frame_count,
    debug_file IS NOT NULL AND debug_id IS NOT NULL AS can_fetch
FROM frames
GROUP BY module_file, debug_file, debug_id
HAVING unnamed_frames > 0
