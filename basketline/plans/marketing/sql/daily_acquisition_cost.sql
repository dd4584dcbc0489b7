-- uses: load_ad_costs, load_web_analytics
WITH first_orders AS (
    SELECT epoch_ms(min(date_delivered) * 1000)::date AS day
    FROM carts
    WHERE status = 'delivered' AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *, (search_cost + social_cost)::double / nullif(new_customers, 0) AS cost_per_customer
FROM (
    SELECT
        campaign_date AS report_date,
        ifnull(sum(cost) FILTER (dataset = 'search_ads'), 0)::decimal(18, 2) AS search_cost,
        ifnull(sum(cost) FILTER (dataset = 'social_ads'), 0)::decimal(18, 2) AS social_cost,
        (SELECT ifnull(sum(sessions), 0)::bigint FROM load_web_analytics
         WHERE event_date = campaign_date) AS web_sessions,
        (SELECT count(*) FROM first_orders WHERE day = campaign_date) AS new_customers
    FROM load_ad_costs
    GROUP BY campaign_date
)
