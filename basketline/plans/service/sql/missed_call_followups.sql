-- uses: call_records
WITH calls AS (
    SELECT *, regexp_replace(raw_digits, '[^0-9]', '', 'g') AS phone
    FROM call_records
    WHERE is_latest AND phone <> '' AND started_at IS NOT NULL
)
SELECT DISTINCT ON (missed.id)
    missed.id AS call_id, missed.phone, missed.started_at AS missed_at, later.id AS followup_id,
    later.direction AS followup_direction,
    date_diff('second', missed.started_at, later.started_at) AS seconds_to_followup
FROM calls missed
LEFT JOIN (FROM calls WHERE answered_at IS NOT NULL) later
    ON later.phone = missed.phone AND later.started_at > missed.started_at
    AND later.started_at <= missed.started_at + INTERVAL 24 HOURS
WHERE missed.direction = 'inbound' AND missed.answered_at IS NULL
ORDER BY later.started_at, later.id
