-- uses: stored_crashes
SELECT ids.uuid,
    CASE WHEN r.uuid IS NOT NULL THEN 'processed' WHEN s.uuid IS NOT NULL THEN 'pending' ELSE 'missing' END AS status,
    s.store, s.meta_json, s.dump_bytes, r.signature, r.date_processed
FROM (SELECT DISTINCT uuid FROM processor_jobs) ids
LEFT JOIN reports r ON r.uuid = ids.uuid
LEFT JOIN stored_crashes s ON s.uuid = ids.uuid
