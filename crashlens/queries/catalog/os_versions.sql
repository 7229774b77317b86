WITH numbers AS (
    SELECT
        CASE
            WHEN os_name ILIKE 'windows%' THEN 'Windows'
            WHEN os_name ILIKE 'mac%' THEN 'Mac OS X'
            WHEN os_name ILIKE 'linux%' THEN 'Linux'
        END AS os_family,
        try_cast(regexp_extract(os_version, '^[0-9]+') AS DOUBLE) AS major,
        try_cast(regexp_extract(os_version, '^[0-9]+\.([0-9]+)', 1) AS DOUBLE) AS minor
    FROM reports
)
SELECT DISTINCT os_family, if(major < 1000, major, 0)::INT AS major_version,
    if(major < 1000 AND minor < 1000, minor, 0)::INT AS minor_version
FROM numbers
WHERE os_family IS NOT NULL
