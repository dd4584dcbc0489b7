-- uses: load_ad_costs, load_app_reports, load_web_analytics
SELECT
    dataset, report_date, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
    sum(ifnull(volume, 0))::bigint AS volume, sum(cost)::decimal(18, 2) AS cost
FROM (
    SELECT dataset, campaign_date, account_id, clicks, ifnull(cost, 0) FROM load_ad_costs
    UNION ALL
    SELECT dataset, event_date, account_id, event_count, NULL FROM load_app_reports
    UNION ALL
    SELECT 'web_analytics', event_date, account_id, sessions, NULL FROM load_web_analytics
) AS stored (dataset, report_date, account_id, volume, cost)
GROUP BY ALL
