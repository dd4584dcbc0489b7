-- uses: polled_events
FROM (SELECT * EXCLUDE id FROM polled_events) WHERE COLUMNS(*) IS NOT NULL
