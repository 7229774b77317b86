SELECT email, uuid, client_crash_date AS crash_date, contact_id IS NULL AS is_new_contact
FROM reports
LEFT JOIN email_contacts USING (email)
WHERE product = 'Quillon' AND version IN ('10.0', '10.0.1', '11.0') AND signature = 'loom::PaneTree::Relayout()'
    AND date_processed::DATE BETWEEN '2024-03-04' AND '2024-03-31' AND len(email) > 4 AND contains(email, '@')
    AND subscribe_status IS NOT FALSE
    AND coalesce(len(list_filter(campaigns, lambda c: c.product = product AND c.signature = signature)), 0) = 0
QUALIFY row_number() OVER (PARTITION BY email ORDER BY client_crash_date DESC NULLS LAST, uuid) = 1
