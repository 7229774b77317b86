-- uses: stored_crashes, collect_submissions
WITH crashes AS (
    SELECT submitted_at, decision, nullif(form ->> 'ProcessType', 'default') AS process, form ->> 'HangID' AS hangid
    FROM stored_crashes
    JOIN collect_submissions USING (receipt_id)
), grains(grain, pattern) AS (
    VALUES ('minute', '%Y-%m-%dT%H:%M'), ('hour', '%Y-%m-%dT%H'), ('day', '%Y-%m-%d'), ('month', '%Y-%m'),
        ('year', '%Y')
)
SELECT grain, strftime(submitted_at, pattern) AS period_label, count(*) AS submitted,
    count(*) FILTER (decision = 'ACCEPT') AS accepted, count(*) FILTER (decision = 'DEFER') AS deferred,
    count(*) FILTER (process IS NOT NULL AND hangid IS NOT NULL) AS hang_pair_count,
    count(*) FILTER (hangid IS NULL AND process = 'plugin') AS plugin_crashes,
    count(*) FILTER (hangid IS NULL AND process = 'content') AS content_crashes,
    count(*) FILTER (hangid IS NULL AND process NOT IN ('plugin', 'content')) AS other_crashes
FROM crashes, grains
GROUP BY ALL
