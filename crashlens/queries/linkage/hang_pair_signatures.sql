-- uses: hang_pairs
SELECT b.product, b.signature AS browser_signature, p.signature AS plugin_signature, p.flash_version,
    count(*) AS pair_count, count(DISTINCT h.hangid) AS hang_count
FROM hang_pairs h
JOIN reports b ON b.uuid = h.uuid
JOIN reports p ON p.uuid = h.paired_uuid
WHERE h.process_type IS NULL AND h.paired_process_type = 'plugin'
GROUP BY ALL
