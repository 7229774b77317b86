SELECT a.uuid, b.uuid AS paired_uuid, a.hangid, a.process_type, b.process_type AS paired_process_type
FROM (SELECT *, try_strptime('20' || regexp_extract(uuid, '[0-9]{6}$'), '%Y%m%d')::TIMESTAMPTZ AS midnight
    FROM reports) a
JOIN reports b ON a.hangid = b.hangid AND a.uuid <> b.uuid
WHERE a.hangid <> '' AND b.date_processed BETWEEN midnight - INTERVAL 1 DAY AND midnight + INTERVAL 1 DAY
