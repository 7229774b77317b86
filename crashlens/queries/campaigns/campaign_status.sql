SELECT c.campaign_id, c.product, c.signature, c.status, count(DISTINCT contact_id) AS contact_count
FROM (SELECT contact_id, unnest(campaigns) AS c FROM email_contacts)
WHERE c.campaign_id IS NOT NULL
GROUP BY ALL
