SELECT uuid, date_processed::DATE AS report_date, product, version, signature, user_comments,
    len(addons)::INT AS addon_count, len(dump)::INT AS dump_chars, false AS has_private_keys
FROM reports
