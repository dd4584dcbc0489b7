-- uses: complete_events
SELECT
    s.email_campaign_id, s.recipient, s.created AS sent_at, min(o.created) AS opened_at,
    min(epoch_ms(o.created) - epoch_ms(s.created)) AS millis_to_open
FROM complete_events s
LEFT JOIN (FROM complete_events WHERE type = 'OPEN') o
    ON o.email_campaign_id = s.email_campaign_id AND o.recipient = s.recipient
    AND o.created BETWEEN s.created AND s.created + INTERVAL 24 HOURS
WHERE s.type = 'SENT'
GROUP BY ALL
