-- uses: call_records
WITH RECURSIVE batch AS (
    SELECT dense_rank() OVER (ORDER BY run_at) AS step, * EXCLUDE (run_at, is_history, is_latest)
    FROM call_records
    WHERE is_history OR started_at >= run_at::date - 1
), stored AS (
    FROM batch WHERE step = 1
    UNION ALL (
        SELECT * REPLACE (step + 1 AS step) FROM stored s
        WHERE step < (SELECT max(step) FROM batch)
            AND NOT EXISTS (FROM batch b WHERE b.step = s.step + 1 AND b.id = s.id)
        UNION ALL
        FROM batch WHERE step IN (SELECT step + 1 FROM stored)
    )
)
SELECT * EXCLUDE step FROM stored WHERE step = (SELECT max(step) FROM batch)
