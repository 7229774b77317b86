WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(date_processed) / 1800) - back) * 1800) + INTERVAL 1 HOUR AS window_end
    FROM reports, (VALUES (0), (1), (2)) AS steps(back), (VALUES (false), (true)) AS variants(on_time_only)
    WHERE date_processed <= window_end AND (NOT on_time_only OR completed_datetime <= window_end + INTERVAL 2 HOUR)
), led AS (
    SELECT *, first(struct_pack(uuid, date_processed, client_crash_date, install_age, uptime)) OVER (
        PARTITION BY on_time_only, window_end, product, version, build, signature, cpu_name, cpu_info, os_name,
            os_version, address, topmost_filenames, reason, app_notes, url
        ORDER BY client_crash_date NULLS LAST, uuid
    ) AS leader
    FROM windowed
), followers AS (
    SELECT *, epoch(client_crash_date) - epoch(leader.client_crash_date) AS gap
    FROM led
    WHERE uuid <> leader.uuid
        AND (install_age IS NULL OR leader.install_age IS NULL OR abs(install_age - gap - leader.install_age) <= 60)
        AND (uptime IS NULL OR leader.uptime IS NULL OR abs(uptime - gap - leader.uptime) <= 60 OR uptime < 60)
), links AS (
    SELECT on_time_only, window_end, uuid, date_processed, leader.uuid AS target FROM followers
    UNION ALL
    SELECT on_time_only, window_end, leader.uuid, leader.date_processed, leader.uuid FROM followers
)
SELECT on_time_only, uuid, min_by(target, window_end) AS duplicate_of, date_processed FROM links GROUP BY ALL
