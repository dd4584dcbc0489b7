-- uses: page_records
SELECT
    run_at, is_history,
    (r->>'id') IS NOT NULL AND row_number() OVER (
        PARTITION BY r->>'id' ORDER BY run_at DESC, page_id DESC, record_no DESC) = 1 AS is_latest,
    (r->>'id')::bigint AS id, r->>'direct_link' AS direct_link, r->>'direction' AS direction,
    r->>'status' AS status, r->>'missed_call_reason' AS missed_call_reason,
    epoch_ms((r->>'started_at')::bigint * 1000) AS started_at,
    epoch_ms((r->>'answered_at')::bigint * 1000) AS answered_at,
    epoch_ms((r->>'ended_at')::bigint * 1000) AS ended_at,
    (r->>'duration')::int AS duration, r->>'voicemail' AS voicemail, r->>'recording' AS recording,
    r->>'asset' AS asset, r->>'raw_digits' AS raw_digits, r->>'user' AS "user",
    r->>'contact' AS contact, (r->>'archived')::boolean AS archived,
    r->>'assigned_to' AS assigned_to, r->>'tags' AS tags, r->>'transferred_to' AS transferred_to,
    r->>'teams' AS teams, r->>'cost' AS cost, r->>'comments' AS comments, r->>'number' AS number
FROM page_records
WHERE endpoint = 'calls'
