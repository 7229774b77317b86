-- uses: report_components, feature_index
SELECT uuid, if(trim(signature, e' \t\n\r\f\x0b') <> '', signature, 'NO_SIGNATURE') AS label,
    coalesce(ids, []) AS feature_ids
FROM reports
LEFT JOIN (
    SELECT uuid, list_sort(list(DISTINCT feature_id)) AS ids
    FROM report_components
    JOIN feature_index ON feature = lower(item)
    GROUP BY ALL
) USING (uuid)
