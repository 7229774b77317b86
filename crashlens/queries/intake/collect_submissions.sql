-- uses: checked_submissions
WITH stamped AS (
    SELECT receipt_id,
        coalesce(crash_id, regexp_replace(
            left(md5(receipt_id::VARCHAR), 9) || printf('%016x', receipt_id) || '2' || strftime(received_at, '%y%m%d'),
            '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5'
        )) AS id,
        crash_id IS NULL AS is_new,
        CASE
            WHEN (form ->> 'Comments') <> '' THEN 100
            WHEN (form ->> 'ReleaseChannel') IN ('nightly', 'aurora', 'beta') THEN 100
            WHEN (form ->> 'ProductName') = 'Quillon' THEN 10
            WHEN (form ->> 'ProductName') = 'Pipwren' THEN 100
            WHEN regexp_matches(form ->> 'Version', '(?s)\..*[A-Za-z]') THEN 100
            WHEN left(form ->> 'ProductName', 1) IN ('T', 'S', 'C') THEN 100
            ELSE 0
        END AS accept_percent
    FROM checked_submissions
    WHERE form IS NOT NULL
)
SELECT receipt_id, id AS crash_id, is_new, accept_percent,
    if(('0x' || left(md5('0:' || id), 15))::BIGINT % 100 < accept_percent, 'ACCEPT', 'DEFER') AS decision
FROM stamped
