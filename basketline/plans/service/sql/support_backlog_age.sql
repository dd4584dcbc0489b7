-- uses: sync_support_conversations, refresh_mailboxes
SELECT
    mailbox_id, status,
    (SELECT min(name) FROM refresh_mailboxes WHERE id = mailbox_id) AS mailbox_name,
    count(*) AS conversations,
    count(*) FILTER (since < '2024-01-30 12:30') AS over_1_day,
    count(*) FILTER (since < '2024-01-24 12:30') AS over_7_days,
    min(since) AS oldest_waiting_since
FROM (
    SELECT mailbox_id, status, min(customer_waiting_since_time) AS since
    FROM sync_support_conversations
    WHERE id IS NOT NULL AND status IN ('active', 'pending')
    GROUP BY mailbox_id, status, id
)
GROUP BY mailbox_id, status
