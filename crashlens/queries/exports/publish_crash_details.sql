-- uses: stack_modules, stack_frames, stack_headers, bugs_for_signatures, hang_pairs
WITH modules AS (
    SELECT uuid, count(*) AS module_count FROM stack_modules WHERE source = 'report' GROUP BY uuid
), frames AS (
    SELECT uuid, count(DISTINCT thread_num) AS thread_count, count(*) FILTER (thread_num = crashing_thread) AS crashing
    FROM stack_frames
    LEFT JOIN stack_headers USING (source, uuid)
    WHERE source = 'report'
    GROUP BY uuid
), outdated AS (
    SELECT uuid, list(addon.addon_id ORDER BY place) AS ids
    FROM (SELECT uuid, unnest(addons) AS addon, generate_subscripts(addons, 1) AS place FROM reports)
    JOIN lookups ON kind = 'addon_site' AND entry = addon.addon_id AND entry_version <> addon.addon_version
    GROUP BY uuid
), bugs AS (
    SELECT signature, list(bug_id ORDER BY list_position) AS ids
    FROM bugs_for_signatures
    WHERE signature <> ''
    GROUP BY signature
), partners AS (
    SELECT uuid, if(min(paired_uuid) < uuid, min(paired_uuid), max(paired_uuid)) AS paired_uuid
    FROM hang_pairs
    GROUP BY uuid
)
SELECT report_id, uuid, coalesce(module_count, 0)::INT AS module_count, coalesce(thread_count, 0)::INT AS thread_count,
    coalesce(crashing, 0)::INT AS crashing_frames, coalesce(outdated.ids, []) AS outdated_addons,
    coalesce(bugs.ids, []) AS bug_ids, coalesce(hangid <> '', false) AS is_hang, paired_uuid
FROM reports
LEFT JOIN modules USING (uuid)
LEFT JOIN frames USING (uuid)
LEFT JOIN outdated USING (uuid)
LEFT JOIN partners USING (uuid)
LEFT JOIN bugs USING (signature)
