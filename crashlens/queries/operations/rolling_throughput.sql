WITH windows AS (
    SELECT *, date_trunc('minute', completed_at) + to_minutes(range) AS minute_start
    FROM processor_jobs, range(1, 6)
    WHERE processor_id IS NOT NULL AND completed_at IS NOT NULL
), counts AS (
    SELECT minute_start, processor_id, count(job_id) AS job_count,
        coalesce(avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6, 0) AS mean_seconds
    FROM (SELECT DISTINCT minute_start FROM windows)
    CROSS JOIN (SELECT DISTINCT processor_id FROM windows)
    LEFT JOIN windows USING (minute_start, processor_id)
    GROUP BY ALL
)
SELECT *, job_count < avg(job_count) OVER one_minute - stddev_pop(job_count) OVER one_minute - 1e-9 AS is_lagging
FROM counts
WINDOW one_minute AS (PARTITION BY minute_start)
