SELECT
    make_timestamp(epoch_us(run_at)) AS run_at, epoch_ms(created) AS created, id, recipient,
    event_type AS type, email_campaign_id
FROM email_events
