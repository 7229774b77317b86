-- uses: busiest_versions, correlation_counts, interesting_modules
WITH sizes AS (
    SELECT product, version, os_name, crash_group, sum(crash_count)::BIGINT AS group_total
    FROM correlation_counts
    WHERE kind = 'crash'
    GROUP BY ALL
), lines AS (
    SELECT product, version, os_name, os_name AS text FROM sizes WHERE crash_group IS NULL AND trim(os_name) <> ''
    UNION ALL BY NAME
    SELECT *, '  ' || crash_group || ' (' || group_total || ' crashes)' AS text
    FROM sizes WHERE crash_group IS NOT NULL AND group_total >= 10
    UNION ALL BY NAME
    SELECT *, group_with * os_total - os_with * group_total AS excess,
        printf(
            '    %3d%% (%d/%d) vs. %3d%% (%d/%d) %s',
            floor(100 * group_with / group_total + 0.5)::INT, group_with, group_total,
            floor(100 * os_with / os_total + 0.5)::INT, os_with, os_total, module_file
        ) AS text
    FROM interesting_modules
)
SELECT product, version,
    (row_number() OVER (
        PARTITION BY product, version
        ORDER BY os_name, group_total DESC NULLS FIRST, crash_group, excess DESC NULLS FIRST, module_file
    ))::INT AS line_no,
    translate(text, e'\r\n', '  ') AS line_text
FROM lines
SEMI JOIN busiest_versions USING (product, version)
