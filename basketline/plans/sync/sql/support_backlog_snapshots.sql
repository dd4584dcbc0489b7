-- uses: conversations_after_each_run
SELECT (run_at - INTERVAL 20 HOURS)::date AS active_date, id
FROM conversations_after_each_run
WHERE status IN ('active', 'pending')
QUALIFY id IS NULL OR rank() OVER (PARTITION BY active_date, id ORDER BY run_at) = 1
