WITH counts AS (
    SELECT product, build_date::DATE AS build_day, signature, count(*) AS crash_count,
        count(*) FILTER (os_name = 'Windows NT') AS win_count, count(*) FILTER (os_name = 'Mac OS X') AS mac_count,
        count(*) FILTER (os_name = 'Linux') AS linux_count
    FROM reports
    WHERE build_date IS NOT NULL
    GROUP BY ALL
)
SELECT product, build_day, signature, crash_count, (sum(crash_count) OVER one_build)::BIGINT AS total_count,
    crash_count / total_count AS frequency, win_count, mac_count, linux_count,
    win_count / greatest(sum(win_count) OVER one_build, 1) AS win_frequency,
    mac_count / greatest(sum(mac_count) OVER one_build, 1) AS mac_frequency,
    linux_count / greatest(sum(linux_count) OVER one_build, 1) AS linux_frequency
FROM counts
WINDOW one_build AS (PARTITION BY product, build_day)
QUALIFY signature IS NOT NULL
