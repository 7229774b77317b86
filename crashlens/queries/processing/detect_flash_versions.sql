-- uses: extract_modules
WITH flash AS (
    SELECT uuid, module_index,
        coalesce(
            module_version,
            nullif(regexp_extract(module_file, '^libflashplayer(.*)\.', 1), ''),
            nullif(regexp_extract(module_file, '^Flash ?Player-?(.*)', 1), ''),
            nullif(entry_version, '')
        ) AS found
    FROM extract_modules
    LEFT JOIN lookups ON kind = 'flash_debug_id' AND entry = debug_id
    WHERE regexp_matches(module_file, '^(NPSWF32\.dll|libflashplayer.*\.|Flash ?Player)')
)
SELECT uuid, coalesce(min_by(found, module_index) FILTER (found IS NOT NULL), '[blank]') AS flash_version
FROM stack_dumps
LEFT JOIN flash USING (uuid)
GROUP BY ALL
