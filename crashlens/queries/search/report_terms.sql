SELECT DISTINCT report_id, uuid, date_processed, product, version, signature, field_name, lower(token) AS term
FROM (
    SELECT *, 'signature' AS field_name, unnest(regexp_extract_all(signature, '\w+')) AS token FROM reports
    UNION ALL
    SELECT *, 'dump', unnest(regexp_extract_all(dump, '\w+')) FROM reports
)
