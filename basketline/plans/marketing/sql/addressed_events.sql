-- uses: polled_events
SELECT *, nullif(lower(trim(recipient, ' ')), '') AS address FROM polled_events
