-- uses: checked_submissions
SELECT crash_id AS uuid, receipt_id, store, submitted_at, meta_json, dump_bytes, form
FROM checked_submissions
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY store = 'primary' DESC, receipt_id) = 1
