-- uses: conversation_records
SELECT
    unnest([request FOR request IN [
        if(strftime(user_updated_at, '%Y-%m') = '2023-12', 'december', NULL),
        if(strftime(user_updated_at, '%Y-%m') = '2024-01' AND mailbox_id = 101
            AND status = 'closed', 'closed_january', NULL),
        if(status = 'pending', 'pending', NULL)
    ] IF request IS NOT NULL]) AS request,
    id, mailbox_id, status, subject, user_updated_at
FROM conversation_records
WHERE is_latest
