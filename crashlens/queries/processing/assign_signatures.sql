-- uses: derived_signatures, crashing_runs, stack_frames
WITH run_ends AS (
    SELECT source, uuid, max(frame_index) AS run_end FROM crashing_runs GROUP BY ALL
), topmost AS (
    SELECT source, uuid, min_by(source_path, frame_index) AS path
    FROM stack_frames
    LEFT JOIN run_ends USING (source, uuid)
    WHERE source_path IS NOT NULL AND (run_end IS NULL OR frame_index <= run_end + 1)
    GROUP BY ALL
)
SELECT uuid, signature, coalesce(path, '') AS topmost_filenames
FROM derived_signatures
LEFT JOIN topmost USING (source, uuid)
WHERE source = 'walker'
