-- uses: stack_frames
WITH located AS (
    SELECT *, string_split(source_path, ':') AS p, split_part(p[2], '/', 1) AS server, p[2][len(server) + 2:] AS repo
    FROM stack_frames
    WHERE source = 'walker'
)
SELECT uuid, frame_index, thread_num, frame_num, module_file, function_name, source_path, source_line, instruction,
    regexp_replace(function_name, '\(.*\)', '') AS short_name,
    if(len(p) = 4, p[3], string_split(source_path, '/')[-1]) AS source_file,
    array_to_string(list_transform(
        regexp_extract_all(l.url, '(?s)\{[a-z]+\}|.'),
        lambda part: CASE part WHEN '{repo}' THEN repo WHEN '{file}' THEN p[3] WHEN '{revision}' THEN p[4]
            WHEN '{line}' THEN coalesce(source_line, '') ELSE part END
    ), '') AS source_link
FROM located
LEFT JOIN lookups l ON l.kind = 'source_link' AND l.entry = if(len(p) = 4, p[1] || ':' || server, NULL)
