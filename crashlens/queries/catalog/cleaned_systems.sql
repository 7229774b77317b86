WITH trimmed AS (
    SELECT uuid, trim(os_name, e' \t\n\r\f\x0b') AS name, trim(os_version, e' \t\n\r\f\x0b') AS banner,
        regexp_extract(banner, '(?s)^0\.0\.0 [Ll]inux.([0-9.]+[0-9])(.*)', ['kernel', 'rest']) AS linux
    FROM reports
)
SELECT uuid, name AS os_name,
    CASE
        WHEN name IS DISTINCT FROM 'Linux' OR banner IS NULL THEN banner
        WHEN linux.kernel = '' THEN ''
        ELSE linux.kernel || ' ' || coalesce(regexp_extract_all(linux.rest, 'i586|i686|sun4u|i86pc|x86_64')[-1],
            '?arch?')
    END AS os_version
FROM trimmed
