WITH distinct_rows AS (
    SELECT DISTINCT *,
        regexp_replace(uuid, '^bp-', '') AS bare_id,
        CASE WHEN json_valid(meta_json) THEN CASE WHEN json_type(meta_json) = 'OBJECT' THEN meta_json END END AS form
    FROM raw_crashes
), dated AS (
    SELECT *,
        try_strptime('20' || right(bare_id, 6), '%Y%m%d') AS id_day,
        form ->> 'submitted_timestamp' AS stated
    FROM distinct_rows
)
SELECT receipt_id, store, received_at, meta_json, form, octet_length(dump) AS dump_bytes,
    CASE WHEN regexp_full_match(bare_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{6}[0-9]{6}') AND id_day IS NOT NULL
        THEN bare_id END AS crash_id,
    coalesce(
        CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(stated AS TIMESTAMP) END,
        id_day
    )::TIMESTAMPTZ AS submitted_at,
    crash_id IS NOT NULL AND form IS NOT NULL AS is_valid
FROM dated
