-- uses: sync_calls, sync_support_conversations, sync_email_events, load_web_analytics
SELECT
    activity_date, count(is_call) AS calls, count(is_conversation) AS conversations,
    count(*) FILTER (status IN ('active', 'pending')) AS open_conversations,
    count(is_event) AS email_events, coalesce(sum(sessions), 0)::bigint AS web_sessions
FROM (
    SELECT started_at::date AS activity_date, true AS is_call FROM sync_calls
    UNION ALL BY NAME
    SELECT user_updated_at::date AS activity_date, true AS is_conversation, status
    FROM sync_support_conversations
    UNION ALL BY NAME
    SELECT created::date AS activity_date, true AS is_event FROM sync_email_events
    UNION ALL BY NAME
    SELECT event_date AS activity_date, sessions FROM load_web_analytics
)
GROUP BY activity_date
