-- uses: stack_frames, stack_headers
WITH own AS (
    SELECT f.*, h.os_name, (row_number() OVER stack - 1)::INT AS frame_depth, min(frame_index) OVER stack AS first_index
    FROM stack_frames f
    JOIN stack_headers h USING (source, uuid)
    WHERE thread_num = crashing_thread
    WINDOW stack AS (PARTITION BY source, uuid ORDER BY frame_index)
)
SELECT * FROM own WHERE frame_index = first_index + frame_depth
