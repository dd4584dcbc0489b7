-- uses: page_records
SELECT
    r->>'id' AS id, r->>'name' AS name, r->>'email' AS email,
    epoch_ms((r->>'created_at')::bigint * 1000) AS created_at,
    epoch_ms((r->>'last_sent_at')::bigint * 1000) AS last_sent_at,
    epoch_ms((r->>'last_responded_at')::bigint * 1000) AS last_responded_at,
    epoch_ms((r->>'next_survey_scheduled_at')::bigint * 1000) AS next_survey_scheduled_at
FROM page_records
WHERE endpoint = 'survey_people'
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY run_at) = 1
