-- uses: page_records
SELECT
    run_at,
    is_history OR (r->>'modifiedAt')::timestamp >= run_at::date - 4 AS in_batch,
    (r->>'id') IS NOT NULL AND row_number() OVER (
        PARTITION BY r->>'id' ORDER BY run_at DESC, page_id DESC, record_no DESC) = 1 AS is_latest,
    (r->>'id')::bigint AS id, (r->>'mailboxId')::bigint AS mailbox_id,
    (r->>'/createdBy/id')::bigint AS created_by_id, r->>'/createdBy/type' AS created_by_type,
    r->>'/createdBy/first' AS created_by_first, r->>'/createdBy/last' AS created_by_last,
    r->>'/createdBy/email' AS created_by_email,
    r->>'/closedByUser/type' AS closed_by_user_type,
    r->>'/closedByUser/first' AS closed_by_user_first,
    r->>'/closedByUser/last' AS closed_by_user_last,
    r->>'/closedByUser/email' AS closed_by_user_email,
    (r->>'/customerWaitingSince/time')::timestamp AS customer_waiting_since_time,
    (r->>'number')::bigint AS number, r->>'preview' AS preview,
    (r->>'/primaryCustomer/id')::bigint AS primary_customer_id,
    r->>'/primaryCustomer/type' AS primary_customer_type,
    r->>'/primaryCustomer/first' AS primary_customer_first,
    r->>'/primaryCustomer/last' AS primary_customer_last,
    r->>'/primaryCustomer/email' AS primary_customer_email,
    r->>'/source/type' AS source_type, r->>'/source/via' AS source_via, r->>'state' AS state,
    r->>'status' AS status, r->>'subject' AS subject, r->>'tags' AS tags, r->>'type' AS type,
    (r->>'userUpdatedAt')::timestamp AS user_updated_at
FROM page_records
WHERE endpoint = 'conversations'
