-- uses: stored_crashes
SELECT uuid, receipt_id, submitted_at, meta_json, dump_bytes
FROM stored_crashes
WHERE submitted_at::DATE BETWEEN '2024-03-11' AND '2024-03-24'
ORDER BY md5('0:' || uuid)
LIMIT 200
