-- uses: call_records
SELECT
    strftime(start, '%Y%m%d') AS slice, count(*) AS calls, min(started_at) AS first_started_at,
    max(started_at) AS last_started_at, sum(ifnull(duration, 0))::bigint AS total_duration
FROM range(TIMESTAMP '2021-02-01', TIMESTAMP '2024-01-31 12:30', INTERVAL 7 DAYS) AS slices (start)
JOIN call_records ON started_at >= start AND started_at < start + INTERVAL 7 DAYS
WHERE is_latest
GROUP BY start
