WITH marked AS (
    SELECT *, queued_at <= tick AND (completed_at IS NULL OR completed_at > tick) AS waits,
        completed_at > tick - INTERVAL 5 MINUTE AND completed_at <= tick AS is_recent
    FROM (SELECT TIMESTAMPTZ '2024-03-25' + to_minutes(5 * (range + 1)) AS tick FROM range(7 * 288))
    LEFT JOIN processor_jobs ON true
), states AS (
    SELECT tick, max(completed_at) FILTER (completed_at <= tick) AS last_completed,
        min(queued_at) FILTER (waits) AS oldest_waiting, count(*) FILTER (waits) AS waiting_jobs,
        count(DISTINCT processor_id) FILTER (is_recent) AS processor_count,
        coalesce(avg(epoch_us(completed_at) - epoch_us(started_at)) FILTER (is_recent) / 1e6, 0) AS avg_process_sec,
        coalesce(avg(epoch_us(completed_at) - epoch_us(queued_at)) FILTER (is_recent) / 1e6, 0) AS avg_wait_sec
    FROM marked
    GROUP BY tick
)
SELECT *, CASE WHEN avg_wait_sec < 300 THEN 'happy' WHEN avg_wait_sec < 600 THEN 'grumpy' ELSE 'deathly' END AS grade
FROM states
