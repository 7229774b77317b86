-- uses: stack_headers
SELECT d.uuid, h.* EXCLUDE (source, uuid, short_lines), coalesce(short_lines, 0)::INT AS short_lines
FROM stack_dumps d
LEFT JOIN stack_headers h ON h.uuid = d.uuid AND source = 'walker'
