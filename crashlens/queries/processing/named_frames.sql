-- uses: crashing_runs
WITH prepared AS (
    SELECT *,
        function_name || if(
            EXISTS (FROM lookups
                WHERE regexp_matches(function_name, if(kind = 'line_number', '^(?:' || entry || ')', NULL))),
            ':' || coalesce(source_line, ''), ''
        ) AS numbered,
        rtrim(source_path, '/\') AS path
    FROM crashing_runs
    WHERE frame_depth < 30
)
SELECT source, uuid, frame_depth,
    CASE
        WHEN function_name IS NOT NULL
            THEN numbered.regexp_replace(' ([*&,])', '\1', 'g').regexp_replace(', ?', ', ', 'g')
            .regexp_replace('(<|, )[0-9]+[uUlL]?([^A-Za-z0-9_])', '\1int\2', 'g')
        WHEN source_path IS NOT NULL AND source_line IS NOT NULL
            THEN string_split(path, if(contains(path, '\'), '\', '/'))[-1] || '#' || source_line
        ELSE concat(if(coalesce(os_name, 'Windows NT') = 'Windows NT', lower(module_file), module_file), '@',
            instruction)
    END AS frame_name
FROM prepared
