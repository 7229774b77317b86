-- uses: normalize_reports, parse_stack_headers, assign_signatures, truncate_stacks
-- uses: detect_flash_versions, extract_addons
SELECT n.uuid, date_processed, product, version, build, client_crash_date, uptime, hangid, process_type,
    os_name, os_version, cpu_name, reason, signature, topmost_filenames, truncated, flash_version,
    coalesce(exit_code = 0, false) AS success,
    (SELECT count(*) FROM extract_addons a WHERE a.uuid = n.uuid)::INT AS addon_count,
    earlier IS NOT NULL AS replaces_report,
    concat_ws(
        '; ',
        if(regexp_full_match(left(form ->> 'CrashTime', 10), '[0-9]+'), NULL, 'no usable crash time'),
        if(regexp_matches(nullif(form ->> 'Add-ons', ''), '(^|,)[^:,]*(,|$)'),
            'add-on entries without a version were skipped', NULL),
        CASE WHEN signature IS NULL THEN 'no stack walker output' WHEN NOT success THEN 'stack walker failed' END,
        if(short_lines > 0, 'unreadable header lines', NULL),
        if(signature IS NOT NULL AND crashing_thread IS NULL, 'no crashing thread', NULL),
        if(run_length > kept_frames, 'long stack shortened', NULL),
        if(replaces_report, 'replaces an earlier report', NULL)
    ) AS processor_notes
FROM normalize_reports n
JOIN stored_crashes USING (uuid)
LEFT JOIN stack_dumps USING (uuid)
LEFT JOIN parse_stack_headers USING (uuid)
LEFT JOIN assign_signatures USING (uuid)
LEFT JOIN truncate_stacks USING (uuid)
LEFT JOIN detect_flash_versions USING (uuid)
LEFT JOIN (SELECT DISTINCT uuid, true AS earlier FROM reports) USING (uuid)
