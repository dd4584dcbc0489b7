WITH parsed AS (
    SELECT
        page_id, endpoint, make_timestamp(epoch_us(run_at)) AS run_at, try_cast(body AS json) AS b
    FROM campaign_pages
), entries AS (
    SELECT run_at, page_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS r
    FROM (SELECT *, json_extract(b, '$.campaigns[*]') AS records FROM parsed)
    WHERE endpoint = 'campaign_list'
), listed AS (
    SELECT
        (r->>'id')::bigint AS email_campaign_id, r->>'appName' AS app_name,
        epoch_ms((r->>'lastUpdatedTime')::bigint) AS last_updated_at, run_at AS listed_at
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY email_campaign_id ORDER BY run_at DESC, page_id DESC, record_no DESC) = 1
), looked_up AS (
    SELECT
        (b->>'id')::bigint AS email_campaign_id, (b->>'contentId')::bigint AS content_id,
        b->>'name' AS name, b->>'subject' AS subject, b->>'type' AS type,
        (b->>'numIncluded')::bigint AS num_included, b->>'counters' AS counters,
        run_at AS details_at
    FROM parsed
    WHERE endpoint = 'campaign_details'
    QUALIFY row_number() OVER (
        PARTITION BY email_campaign_id ORDER BY run_at DESC, page_id DESC) = 1
)
FROM listed FULL JOIN looked_up USING (email_campaign_id) WHERE email_campaign_id IS NOT NULL
