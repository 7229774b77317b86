-- uses: named_frames, stored_crashes
WITH patterns AS (
    SELECT '^(?:' || string_agg(entry, '|') FILTER (kind = 'irrelevant') || ')' AS irrelevant,
        '^(?:' || string_agg(entry, '|') FILTER (kind = 'prefix') || ')' AS prefix
    FROM lookups
), sentinels AS (
    SELECT n.source, n.uuid, min(n.frame_depth) AS start
    FROM named_frames n
    JOIN lookups l ON l.kind = 'sentinel' AND l.entry = n.frame_name
    WHERE l.title IS NULL
        OR EXISTS (FROM named_frames c WHERE c.source = n.source AND c.uuid = n.uuid AND c.frame_name = l.title)
    GROUP BY ALL
), kept AS (
    SELECT source, uuid, frame_depth, frame_name
    FROM named_frames
    LEFT JOIN sentinels USING (source, uuid)
    CROSS JOIN patterns
    WHERE frame_depth >= coalesce(start, 0) AND regexp_matches(frame_name, irrelevant) IS NOT TRUE
    QUALIFY count(*) FILTER (regexp_matches(frame_name, prefix) IS NOT TRUE) OVER (
        PARTITION BY source, uuid ORDER BY frame_depth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
), crashes AS (
    SELECT 'walker' AS source, uuid, form ->> 'HangID' AS hangid FROM stack_dumps LEFT JOIN stored_crashes USING (uuid)
    UNION ALL
    SELECT 'report', uuid, hangid FROM reports WHERE dump IS NOT NULL
), joined AS (
    SELECT source, uuid,
        concat(if(hangid <> '', 'hang | ', ''), string_agg(frame_name, ' | ' ORDER BY frame_depth)) AS text
    FROM crashes
    LEFT JOIN kept USING (source, uuid)
    GROUP BY source, uuid, hangid
)
SELECT source, uuid,
    if(text = '', coalesce(frame_name, ''), replace(if(len(text) > 255, left(text, 252) || '...', text), '''', ''''''))
        AS signature
FROM joined
LEFT JOIN (FROM named_frames WHERE frame_depth = 0) USING (source, uuid)
