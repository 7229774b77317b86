-- uses: stored_crashes
SELECT uuid, receipt_id, store, submitted_at, meta_json, dump_bytes FROM stored_crashes
