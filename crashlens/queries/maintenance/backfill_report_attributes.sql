-- uses: stored_crashes
WITH patched AS (
    SELECT *, coalesce(form ->> 'ReleaseChannel', release_channel) AS new_channel,
        if(process_type IS NULL AND plugin_filename IS NOT NULL, 'plugin', process_type) AS new_type
    FROM reports
    LEFT JOIN stored_crashes USING (uuid)
)
SELECT uuid, new_channel AS release_channel, new_type AS process_type,
    (new_channel IS DISTINCT FROM p.release_channel) OR (new_type IS DISTINCT FROM p.process_type) AS changed
FROM patched p
