SELECT product, version, count(*) AS report_count,
    (row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, version))::INT AS version_position,
    product = 'Quillon' AND contains(version, 'b')
        AND row_number() OVER (PARTITION BY product, contains(version, 'b') ORDER BY count(*) DESC, version) <= 2
        AS is_beta_pick
FROM reports
WHERE completed_datetime > '2024-03-31' AND completed_datetime < '2024-04-01'
GROUP BY product, version
QUALIFY version_position <= 3 OR is_beta_pick
