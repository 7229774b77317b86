-- uses: stack_lines
SELECT source, uuid, line_no,
    list_transform(string_split(line, '|'), lambda field: nullif(trim(field, e' \t\n\r\f\x0b'), '')) AS f
FROM stack_lines
WHERE in_header
