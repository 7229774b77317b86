-- uses: stored_crashes
SELECT *, form ->> 'ProductName' AS product, form ->> 'Version' AS version,
    CASE WHEN regexp_full_match(form ->> 'CrashTime', '[0-9]{1,10}')
        THEN to_timestamp((form ->> 'CrashTime')::BIGINT)::DATE END AS crash_date
FROM stored_crashes
