-- uses: cleaned_systems
SELECT DISTINCT os_name, os_version FROM cleaned_systems WHERE os_name IS NOT NULL
