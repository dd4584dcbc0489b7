SELECT
    page_id, endpoint, make_timestamp(epoch_us(run_at)) AS run_at,
    if(json_type(found) = 'ARRAY', json_extract(found, '$[*]'), NULL) AS records
FROM (
    SELECT *, json_extract(
        try_cast(body AS json),
        CASE endpoint
            WHEN 'calls' THEN '$.calls'
            WHEN 'mailboxes' THEN '$.mailboxes'
            WHEN 'marketing_emails' THEN '$.objects'
            ELSE '$'
        END) AS found
    FROM api_pages
)
