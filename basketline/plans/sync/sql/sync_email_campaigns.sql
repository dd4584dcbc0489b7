-- uses: listed_campaigns
SELECT * EXCLUDE (run_at, page_id, record_no)
FROM listed_campaigns
QUALIFY email_campaign_id IS NULL
    OR rank() OVER (PARTITION BY email_campaign_id ORDER BY run_at) = 1
