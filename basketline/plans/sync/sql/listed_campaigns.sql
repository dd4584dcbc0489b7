-- uses: page_records
SELECT
    run_at, page_id, record_no,
    (r->>'ab')::boolean AS ab, r->>'analyticsPageType' AS analytics_page_type,
    epoch_ms((r->>'created')::bigint) AS created, r->>'fromName' AS from_name,
    replace(r->>'name', '✈', '') AS name, (r->>'id')::bigint AS id, r->>'campaign' AS campaign,
    r->>'campaignName' AS campaign_name,
    unnest(r->>'$.allEmailCampaignIds[*]')::bigint AS email_campaign_id
FROM page_records
WHERE endpoint = 'marketing_emails'
