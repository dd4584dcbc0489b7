-- uses: addressed_events
SELECT DISTINCT ON (c.id) c.id AS cart_id, user_id, email_campaign_id, created AS clicked_at
FROM carts c
JOIN app_users u ON u.id = c.user_id
LEFT JOIN (FROM addressed_events WHERE type = 'CLICK' AND email_campaign_id IS NOT NULL)
    ON address = lower(trim(u.email, ' '))
    AND epoch_ms(created) BETWEEN (finish_datetime - 72 * 3600) * 1000 AND finish_datetime * 1000
WHERE status = 'delivered' AND finish_datetime IS NOT NULL
ORDER BY created DESC, email_campaign_id DESC
