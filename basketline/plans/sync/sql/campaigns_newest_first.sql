-- uses: sync_email_campaigns
SELECT
    row_number() OVER (ORDER BY created DESC NULLS FIRST, email_campaign_id DESC NULLS FIRST)
        AS position,
    email_campaign_id, created
FROM sync_email_campaigns
