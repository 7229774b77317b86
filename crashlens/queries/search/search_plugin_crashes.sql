SELECT search_name, signature, plugin_name, plugin_version, plugin_filename, count(*) AS crash_count,
    count(hangid) AS hang_count
FROM (
    SELECT 'name' AS search_name, * FROM reports WHERE contains(plugin_name, 'Player')
    UNION ALL
    SELECT 'file', * FROM reports WHERE starts_with(plugin_filename, 'np') OR starts_with(plugin_filename, 'lib')
)
WHERE process_type = 'plugin'
GROUP BY ALL
