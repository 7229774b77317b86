WITH choices AS (
    SELECT token, first(status ORDER BY visited_at DESC, visit_id DESC) = 'true' AS subscribes,
        count(DISTINCT visit_id) AS changes, max(visited_at) AS last_change_at
    FROM subscription_visits
    WHERE token <> '' AND status <> ''
    GROUP BY token
)
SELECT contact_id, email, c.subscribe_status AS status_before,
    coalesce(subscribes, c.subscribe_status) AS subscribe_status, coalesce(changes, 0) AS change_count, last_change_at
FROM email_contacts c
LEFT JOIN choices ON token = subscribe_token
