-- uses: leftover_events, polled_events
SELECT * EXCLUDE run_at
FROM leftover_events ANTI JOIN polled_events USING (created, recipient, type, email_campaign_id)
