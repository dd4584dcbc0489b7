-- uses: complete_events
SELECT DISTINCT * EXCLUDE run_at
FROM complete_events e
WHERE (created + INTERVAL 4 HOURS <= (
    SELECT max(created) FROM complete_events WHERE run_at < e.run_at)) IS NOT TRUE
