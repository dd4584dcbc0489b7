-- uses: refresh_mailboxes, sync_support_conversations, support_backlog_snapshots
SELECT table_name, row_count, id_count, row_count - with_id AS null_ids
FROM (
    SELECT 'mailboxes', count(*), count(DISTINCT id), count(id) FROM refresh_mailboxes
    UNION ALL
    SELECT 'conversations', count(*), count(DISTINCT id), count(id) FROM sync_support_conversations
    UNION ALL
    SELECT 'backlog', count(*), count(DISTINCT id), count(id) FROM support_backlog_snapshots
) AS sizes (table_name, row_count, id_count, with_id)
