-- uses: call_records
SELECT id, direction, status, started_at, answered_at, ended_at, duration, archived, tags, run_at
FROM call_records
WHERE is_latest
