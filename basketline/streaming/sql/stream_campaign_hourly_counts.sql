-- uses: complete_events
SELECT
    email_campaign_id, date_trunc('hour', created) AS hour_start, count(*) AS events,
    count(*) FILTER (type = 'OPEN') AS opens, count(*) FILTER (type = 'CLICK') AS clicks,
    count(*) FILTER (type = 'BOUNCE') AS bounces
FROM (SELECT DISTINCT * EXCLUDE run_at FROM complete_events)
GROUP BY ALL
