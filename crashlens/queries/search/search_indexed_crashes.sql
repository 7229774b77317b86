-- uses: report_terms
SELECT uuid, date_processed, product, version, signature, list_sort(list(DISTINCT term)) AS matched_terms
FROM report_terms
WHERE term IN ('d2dlite', 'vm_interpret', 'free', 'memset')
GROUP BY report_id, uuid, date_processed, product, version, signature
