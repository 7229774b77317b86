WITH halves AS (FROM reports WHERE hangid <> '' AND completed_datetime <= date_processed + INTERVAL 7 DAY)
SELECT b.uuid AS browser_uuid, p.uuid AS plugin_uuid, hangid, b.signature AS browser_signature,
    p.signature AS plugin_signature, (epoch_us(p.date_processed) - epoch_us(b.date_processed)) / 1e6 AS gap_seconds
FROM halves b
JOIN halves p USING (hangid)
WHERE b.process_type IS NULL AND p.process_type = 'plugin' AND abs(gap_seconds) <= 48 * 3600
