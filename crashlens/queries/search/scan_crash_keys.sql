SELECT uuid, date_processed::DATE AS report_date,
    CASE
        WHEN product <> 'Quillon' THEN 'product'
        WHEN version <> '10.0.1' THEN 'version'
        WHEN os_name IS DISTINCT FROM 'Windows NT' THEN 'os'
        WHEN starts_with(os_version, '6.1') IS NOT TRUE THEN 'os_version'
        ELSE 'kept'
    END AS outcome
FROM reports
WHERE report_date BETWEEN '2024-03-11' AND '2024-03-24'
