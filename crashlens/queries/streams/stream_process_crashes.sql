-- uses: process_crashes
SELECT uuid, date_processed, product, version, build, uptime, hangid, os_name, signature, flash_version, success
FROM process_crashes
