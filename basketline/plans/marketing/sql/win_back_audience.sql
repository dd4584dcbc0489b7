-- uses: addressed_events, sync_support_conversations
SELECT *
FROM (
    SELECT
        u.id AS user_id, lower(trim(email, ' ')) AS email,
        (DATE '2024-01-31' - epoch_ms(max(date_delivered) * 1000)::date)::int AS days_since_order
    FROM app_users u JOIN carts c ON c.user_id = u.id AND status = 'delivered'
    WHERE email_subscribed
    GROUP BY ALL
)
WHERE days_since_order BETWEEN 30 AND 100 AND email <> ''
    AND NOT EXISTS (
        FROM addressed_events
        WHERE address = email AND type IN ('BOUNCE', 'UNSUBSCRIBE', 'SPAMREPORT'))
    AND NOT EXISTS (
        FROM sync_support_conversations
        WHERE lower(trim(primary_customer_email, ' ')) = email AND status IN ('active', 'pending'))
