-- uses: stored_crashes
WITH numbers AS (
    SELECT *,
        list_transform(
            [
                left(form ->> 'CrashTime', 10), split_part(form ->> 'timestamp', '.', 1), form ->> 'StartupTime',
                form ->> 'InstallTime', form ->> 'SecondsSinceLastCrash'
            ],
            lambda t: CASE WHEN regexp_full_match(t, '[0-9]{1,10}') THEN t::BIGINT END
        ) AS n,
        coalesce(n[1], n[2], floor(epoch(submitted_at))::BIGINT) AS crash,
        coalesce(n[3], crash) AS startup,
        left(form ->> 'BuildID', 10) AS build_hour
    FROM stored_crashes
    WHERE (form ->> 'ProductName') <> '' AND (form ->> 'Version') <> ''
)
SELECT uuid, submitted_at AS date_processed,
    left(form ->> 'ProductName', 30) AS product, left(form ->> 'Version', 16) AS version,
    left(form ->> 'BuildID', 16) AS build, left(form ->> 'URL', 255) AS url, left(form ->> 'Email', 100) AS email,
    left(form ->> 'Comments', 500) AS user_comments, left(form ->> 'Notes', 1000) AS app_notes,
    left(form ->> 'Distributor', 20) AS distributor, left(form ->> 'ProcessType', 10) AS process_type,
    form ->> 'HangID' AS hangid, coalesce(form ->> 'ReleaseChannel', 'unknown') AS release_channel,
    to_timestamp(crash) AS client_crash_date, greatest(crash - startup, 0) AS uptime,
    crash - coalesce(n[4], startup) AS install_age, n[5] AS last_crash,
    CASE WHEN regexp_full_match(build_hour, '(19|[2-9][0-9])[0-9]{8}')
        THEN try_strptime(build_hour, '%Y%m%d%H')::TIMESTAMPTZ END AS build_date,
    lower(form ->> 'EMCheckCompatibility') = 'true' AS addons_checked
FROM numbers
