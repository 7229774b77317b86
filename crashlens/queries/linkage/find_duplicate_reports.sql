-- uses: duplicate_links
SELECT uuid, duplicate_of, date_processed FROM duplicate_links WHERE NOT on_time_only
