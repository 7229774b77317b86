-- uses: stack_frames
SELECT product, os_name, function_name, count(*) AS occurrences
FROM stack_frames
JOIN reports USING (uuid)
WHERE source = 'report' AND function_name IS NOT NULL
GROUP BY ALL
