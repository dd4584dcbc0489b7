-- uses: polled_events
WITH polls AS (
    SELECT
        run_at,
        (SELECT epoch_ms(max(created) - INTERVAL 4 HOURS)
         FROM polled_events WHERE run_at < p.run_at) AS cursor_millis,
        count(*) AS row_count
    FROM polled_events p
    GROUP BY run_at
), events AS (
    SELECT *, run_at > min(run_at) OVER (
        PARTITION BY created, recipient, type, email_campaign_id) AS known
    FROM (SELECT DISTINCT * EXCLUDE id FROM polled_events)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    polls.*,
    count(*) FILTER (known) AS known_events,
    count(*) FILTER (NOT known AND epoch_ms(created) < cursor_millis) AS missed_events,
    count(known) - known_events - missed_events AS new_events
FROM polls LEFT JOIN events ON events.run_at = polls.run_at
GROUP BY polls.run_at, cursor_millis, row_count
