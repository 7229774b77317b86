SELECT uuid, signature,
    (row_number() OVER (PARTITION BY signature ORDER BY nullif(r.email, ''), client_crash_date, uuid))::INT
        AS list_position,
    nullif(r.email, '') AS email, client_crash_date, user_comments
FROM reports r
WHERE user_comments IS NOT NULL AND date_processed BETWEEN '2024-03-18' AND '2024-04-01'
