-- uses: cleaned_systems, sync_bug_links, find_duplicate_reports
WITH texts AS (
    SELECT uuid, signature, url, 'http://crashes.example/report/index/' || uuid AS uuid_url,
        strftime(client_crash_date, '%Y%m%d%H%M') AS client_crash_date,
        strftime(r.date_processed, '%Y%m%d%H%M') AS date_processed, product, version, build, branch, r.os_name,
        c.os_version, cpu_name || ' | ' || cpu_info AS cpu_info, address,
        coalesce((SELECT string_agg(bug_id, ',' ORDER BY bug_id) FROM sync_bug_links b WHERE b.signature = r.signature),
            '')
            AS bug_list,
        replace(user_comments, chr(9), ' ') AS user_comments, if(contains(email, '@'), 'yes', '') AS email,
        topmost_filenames,
        CASE addons_checked WHEN true THEN 'checked' WHEN false THEN 'not' ELSE '[unknown]' END AS addons_checked,
        flash_version, hangid, reason, process_type, app_notes, duplicate_of, release_channel
    FROM reports r
    JOIN cleaned_systems c USING (uuid)
    LEFT JOIN find_duplicate_reports USING (uuid)
    LEFT JOIN product_versions ON origin = 'manual' AND product_name = product AND version_string = version
), flattened AS (
    SELECT uuid, replace(replace(trim(COLUMNS(* EXCLUDE (uuid)), e' \t\n\r\f\x0b'), chr(13), ''), chr(10), ' | ')
        AS '\0'
    FROM texts
), numbers AS (
    SELECT uuid, last_crash, uptime AS uptime_seconds, install_age,
        (
            SELECT sum(adu_count)::BIGINT FROM raw_adu
            WHERE adu_date = date_processed::DATE + 1 AND product_name = product AND product_version = version
                AND left(product_os_platform, 3) = left(os_name, 3) AND contains(os_version, product_os_version)
        ) AS adu_count
    FROM reports
)
SELECT signature, url, uuid_url, client_crash_date, date_processed, last_crash, product, version, build, branch,
    os_name,
    os_version, cpu_info, address, bug_list, user_comments, uptime_seconds, email, adu_count, topmost_filenames,
    addons_checked, flash_version, hangid, reason, process_type, app_notes, install_age, duplicate_of, release_channel
FROM flattened
JOIN numbers USING (uuid)
