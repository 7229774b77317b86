-- uses: crashing_runs, stack_lines
WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS frames FROM crashing_runs WHERE source = 'walker'
), shortened AS (
    SELECT uuid, string_agg(line, chr(10) ORDER BY line_no) AS short_text
    FROM stack_lines
    ANTI JOIN (FROM runs WHERE frame_depth > 100 AND frame_depth < frames - 10) USING (uuid, line_no)
    WHERE source = 'walker'
    GROUP BY ALL
)
SELECT uuid, coalesce(frames, 0)::INT AS run_length, run_length > 100 AS truncated,
    least(run_length, 111) AS kept_frames, short_text
FROM stack_dumps
LEFT JOIN (SELECT DISTINCT uuid, frames FROM runs) USING (uuid)
LEFT JOIN shortened USING (uuid)
