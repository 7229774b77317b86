-- uses: checked_submissions
SELECT receipt_id, store, if(is_valid, s.crash_id, NULL) AS crash_id,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN s.crash_id IN (SELECT crash_id FROM checked_submissions WHERE is_valid AND store = 'primary')
            THEN 'present'
        WHEN receipt_id = min(receipt_id) OVER (PARTITION BY s.crash_id, is_valid) THEN 'added'
        ELSE 'repeat'
    END AS outcome
FROM checked_submissions s
WHERE store IN ('fallback', 'orphan')
