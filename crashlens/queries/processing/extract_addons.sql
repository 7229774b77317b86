-- uses: stored_crashes
WITH entries AS (
    SELECT uuid, unnest(listed) AS entry, (generate_subscripts(listed, 1) - 1)::INT AS addon_index
    FROM (SELECT uuid, string_split(form ->> 'Add-ons', ',') AS listed FROM stored_crashes)
)
SELECT uuid, addon_index, left(split_part(entry, ':', 1), 100) AS addon_id, split_part(entry, ':', 2) AS addon_version
FROM entries
WHERE contains(entry, ':')
