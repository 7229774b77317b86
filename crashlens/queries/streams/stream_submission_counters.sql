-- uses: checked_submissions
WITH minutes AS (
    SELECT date_trunc('minute', submitted_at) AS minute_start, count(*) AS submitted,
        count(*) FILTER ((form ->> 'ProcessType') <> 'default' AND (form ->> 'HangID') IS NOT NULL) AS hang_pair_count,
        count(*) FILTER ((form ->> 'ProcessType') <> 'default' AND (form ->> 'HangID') IS NULL) AS out_of_process,
        count(*) FILTER (crash_id NOT IN (SELECT uuid FROM stack_dumps)) AS unprocessed
    FROM checked_submissions
    WHERE is_valid
    GROUP BY minute_start
)
SELECT *, (sum(unprocessed) OVER (ORDER BY minute_start))::BIGINT AS backlog FROM minutes
