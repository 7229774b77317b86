WITH markers AS (
    SELECT *, trim(unnest(regexp_extract_all(cf_crash_signature, '(?s)\[@(.*?)\]', 1)), e' \t\n\r\f\x0b') AS signature
    FROM (FROM bug_feed QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY bug_id))
)
SELECT DISTINCT bug_id, signature, bug_status, resolution, short_desc FROM markers SEMI JOIN reports USING (signature)
