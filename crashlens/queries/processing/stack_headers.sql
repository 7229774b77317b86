-- uses: header_fields
WITH last_lines AS (
    SELECT source, uuid,
        max_by(f, line_no) FILTER (len(f) >= 3 AND f[1] = 'OS') AS os,
        max_by(f, line_no) FILTER (len(f) >= 3 AND f[1] = 'CPU') AS cpu,
        max_by(f, line_no) FILTER (len(f) >= 3 AND f[1] = 'Crash') AS crash,
        count(*) FILTER (len(f) < 3) AS short_lines
    FROM header_fields
    GROUP BY ALL
)
SELECT source, uuid, left(os[2], 100) AS os_name, left(os[3], 100) AS os_version, left(cpu[2], 100) AS cpu_name,
    nullif(concat_ws(' | ', left(cpu[3], 100), left(cpu[4], 100)), '') AS cpu_info, left(cpu[4], 100) AS cpu_cores,
    left(crash[2], 255) AS reason, left(crash[3], 20) AS address,
    CASE WHEN regexp_full_match(crash[4], '[0-9]{1,9}') THEN crash[4]::INT END AS crashing_thread, short_lines
FROM last_lines
