-- uses: sync_bug_links
SELECT signature, bug_id, resolution,
    coalesce(bug_status IN ('UNCONFIRMED', 'NEW', 'ASSIGNED', 'REOPENED'), false) AS is_open,
    (row_number() OVER (
        PARTITION BY signature
        ORDER BY list_position(
            ['', 'WORKSFORME', 'WONTFIX', 'DUPLICATE', 'INVALID', 'FIXED', 'INCOMPLETE'],
            trim(coalesce(resolution, ''), e' \t\n\r\f\x0b')
        ) NULLS FIRST, bug_id
    ))::INT AS list_position,
    ARRAY(SELECT o.signature FROM sync_bug_links o WHERE o.bug_id = l.bug_id AND o.signature <> l.signature ORDER BY 1)
        AS related_signatures
FROM sync_bug_links l
