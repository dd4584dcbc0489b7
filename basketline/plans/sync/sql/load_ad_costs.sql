-- uses: daily_lines
SELECT
    account_id, dataset, report_date AS campaign_date, cell[2] AS campaign,
    counts[3] AS impressions, counts[4] AS clicks, amounts[5] AS cost
FROM daily_lines
WHERE dataset IN ('search_ads', 'social_ads')
