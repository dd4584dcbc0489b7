-- uses: conversation_records
WITH RECURSIVE batch AS (
    SELECT * EXCLUDE (in_batch, is_latest) FROM conversation_records WHERE in_batch
), runs AS (
    SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run FROM batch GROUP BY run_at
), stored AS (
    FROM batch WHERE run_at = (SELECT min(run_at) FROM runs)
    UNION ALL (
        SELECT s.* REPLACE (
            next_run AS run_at,
            if(status = 'active' AND customer_waiting_since_time >= next_run::date - 4,
                'closed', status) AS status)
        FROM stored s JOIN runs ON runs.run_at = s.run_at
        WHERE next_run IS NOT NULL
            AND NOT EXISTS (FROM batch b WHERE b.run_at = next_run AND b.id = s.id)
        UNION ALL
        FROM batch WHERE run_at IN (SELECT next_run FROM runs SEMI JOIN stored USING (run_at))
    )
)
FROM stored
