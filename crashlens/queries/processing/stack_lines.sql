WITH texts AS (
    SELECT 'walker' AS source, uuid, string_split(stack_text, chr(10)) AS lines FROM stack_dumps
    UNION ALL
    SELECT 'report', uuid, string_split(dump, chr(10)) FROM reports
), numbered AS (
    SELECT source, uuid, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
), trimmed AS (
    SELECT *, trim(line, e' \t\n\r\f\x0b') AS content FROM numbered
)
SELECT *, NOT bool_or(content = '') OVER (PARTITION BY source, uuid ORDER BY line_no) AS in_header
FROM trimmed
