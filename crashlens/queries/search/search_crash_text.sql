WITH words AS (
    SELECT *, regexp_extract_all(lower(signature), '\w+') AS in_signature,
        regexp_extract_all(lower(dump), '\w+') AS in_dump
    FROM reports
)
SELECT 'signature_terms' AS search_name, uuid, signature FROM words
WHERE list_has_any(in_signature, ['memset', 'relayout'])
UNION ALL
SELECT 'any_field_terms', uuid, signature FROM words
WHERE list_has_any(list_concat(in_signature, in_dump), ['d2dlite', 'vm_interpret', 'free'])
UNION ALL
SELECT 'phrase', uuid, signature FROM reports WHERE signature ILIKE '%unsigned int%' OR dump ILIKE '%unsigned int%'
UNION ALL
SELECT 'starts_with', uuid, signature FROM reports WHERE signature ILIKE 'hang | await%'
