-- uses: resolve_report_versions
WITH covered AS (FROM reports WHERE date_processed BETWEEN '2024-03-04' AND '2024-04-01')
SELECT 'recent' AS search_name, uuid, signature FROM covered
WHERE date_processed >= '2024-03-25' AND product IN ('Quillon', 'Pipwren') AND os_name IN ('Windows NT', 'Linux')
    AND hangid IS NULL AND process_type IS NULL AND starts_with(signature, 'loom::')
UNION ALL
SELECT 'versions', uuid, signature FROM covered JOIN resolve_report_versions USING (uuid)
WHERE product_name = 'Quillon' AND version_string IN ('10.0.1', '11.0b2', '11.0b3')
    AND lower(release_channel) NOT IN ('nightly', 'aurora') AND contains(signature, '_')
UNION ALL
SELECT 'plugin_hangs', uuid, signature FROM covered
WHERE hangid IS NOT NULL AND process_type = 'plugin' AND EXISTS (
    FROM product_versions
    WHERE origin = 'manual' AND product_name = product AND version_string = version AND branch IN ('1.8', '1.9')
)
UNION ALL
SELECT 'exact', uuid, signature FROM covered
WHERE signature = 'loom::PaneTree::Relayout()' AND build = '20240214133706' AND reason = 'FAULT_BAD_WRITE'
UNION ALL
SELECT 'null_signature', uuid, signature FROM covered WHERE signature IS NULL
UNION ALL
SELECT 'empty_signature', uuid, signature FROM covered WHERE signature = ''
