-- uses: addressed_events, sync_email_campaigns
SELECT
    email_campaign_id,
    (SELECT min(name) FROM sync_email_campaigns WHERE email_campaign_id = e.email_campaign_id)
        AS name,
    count(DISTINCT address) FILTER (type = 'SENT') AS sent,
    count(DISTINCT address) FILTER (type = 'DELIVERED') AS delivered,
    count(DISTINCT address) FILTER (type = 'OPEN') AS opened,
    count(DISTINCT address) FILTER (type = 'CLICK') AS clicked,
    count(DISTINCT address) FILTER (type = 'BOUNCE') AS bounced,
    count(DISTINCT address) FILTER (type = 'UNSUBSCRIBE') AS unsubscribed,
    opened / nullif(delivered, 0) AS open_rate,
    clicked / nullif(delivered, 0) AS click_rate
FROM addressed_events e
WHERE email_campaign_id IS NOT NULL
GROUP BY email_campaign_id
