-- uses: stack_lines
SELECT source, uuid, line_no,
    (row_number() OVER (PARTITION BY source, uuid ORDER BY line_no) - 1)::INT AS frame_index,
    f[1]::INT AS thread_num, f[2]::INT AS frame_num, nullif(f[3], '') AS module_file, nullif(f[4], '') AS function_name,
    nullif(f[5], '') AS source_path, nullif(f[6], '') AS source_line, nullif(f[7], '') AS instruction
FROM (SELECT *, string_split(content, '|') AS f FROM stack_lines WHERE NOT in_header)
WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]{1,9}') AND regexp_full_match(f[2], '[0-9]{1,9}')
