-- uses: load_campaign_details, sync_email_marketing
FROM (
    SELECT
        email_campaign_id, kind AS type, coalesce((counters->>lower(kind))::bigint, 0) AS reported,
        (
            SELECT count(DISTINCT (created, recipient))
            FROM sync_email_marketing e
            WHERE e.email_campaign_id = c.email_campaign_id AND e.type = kind
                AND created <= details_at AND recipient IS NOT NULL
        ) AS stored
    FROM load_campaign_details c,
        unnest(['SENT', 'DELIVERED', 'BOUNCE', 'OPEN', 'CLICK', 'UNSUBSCRIBE', 'SPAMREPORT'])
            AS kinds(kind)
    WHERE counters IS NOT NULL
)
SELECT *, reported - stored AS missing
WHERE reported <> stored
