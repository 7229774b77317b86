WITH parts AS (
    SELECT uuid, regexp_extract(
        trim(url, e' \t\n\r\f\x0b'), '(?s)^(\w+:)(//)?([^/]*)(.*)', ['scheme', 'slashes', 'host', 'rest']
    ) AS p
    FROM reports
)
SELECT uuid, rtrim(p.scheme || p.slashes || p.host || regexp_replace(p.rest, '(?s)[?&=;].*', ''), '/') AS url,
    p.host AS url_domain
FROM parts
WHERE p.slashes <> '' OR p.host <> ''
