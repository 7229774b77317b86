-- uses: visible_reports
SELECT *, to_timestamp((floor(epoch(date_processed) / 720) + 1) * 720) AS window_end
FROM visible_reports
WHERE NOT ends_with(version, 'pre')
    OR starts_with(build, strftime(report_date, '%Y%m%d'))
    OR starts_with(build, strftime(report_date - 1, '%Y%m%d'))
