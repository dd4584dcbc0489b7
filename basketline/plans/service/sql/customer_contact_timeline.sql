-- uses: call_records, conversation_records, addressed_events
WITH entries (user_id, kind, ref, happened_at) AS (
    SELECT u.id, 'delivery', c.id, epoch_ms(date_delivered * 1000)
    FROM app_users u JOIN carts c ON c.user_id = u.id AND status = 'delivered'
    UNION
    SELECT u.id, 'call', c.id, started_at
    FROM app_users u JOIN call_records c
        ON regexp_replace(phone, '[^0-9]', '', 'g') = regexp_replace(raw_digits, '[^0-9]', '', 'g')
    WHERE is_latest AND regexp_matches(phone, '[1-9]')
    UNION
    SELECT u.id, 'conversation', c.id, user_updated_at
    FROM app_users u JOIN conversation_records c
        ON lower(trim(email, ' ')) = lower(trim(primary_customer_email, ' '))
    WHERE is_latest AND trim(email, ' ') <> ''
    UNION
    SELECT u.id, 'click', email_campaign_id, created
    FROM app_users u JOIN addressed_events ON lower(trim(email, ' ')) = address AND type = 'CLICK'
)
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY happened_at, kind, ref) AS position,
    kind, ref, happened_at
FROM entries
WHERE ref IS NOT NULL AND happened_at IS NOT NULL
