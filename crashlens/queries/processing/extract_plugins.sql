-- uses: stored_crashes
WITH crashes AS (
    SELECT uuid, coalesce(form ->> 'PluginFilename', '') AS plugin_filename,
        coalesce(form ->> 'PluginName', '') AS plugin_name, coalesce(form ->> 'PluginVersion', '') AS plugin_version
    FROM stored_crashes
    WHERE (form ->> 'ProcessType') = 'plugin'
)
SELECT uuid, dense_rank() OVER (ORDER BY plugin_filename, plugin_name) AS plugin_id, * EXCLUDE (uuid) FROM crashes
