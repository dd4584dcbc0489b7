-- uses: delivered_orders_feed
SELECT
    level, currency, if(level = 'currency', NULL, company) AS company,
    if(level = 'city', city, NULL) AS city,
    count(*) AS orders, count(DISTINCT user_id) AS customers,
    sum(ifnull(gmv, 0))::decimal(18, 2) AS gmv
FROM (
    SELECT DISTINCT
        cart_id, user_id, currency, company, city, gmv,
        unnest(['city', 'company', 'currency']) AS level
    FROM delivered_orders_feed
)
GROUP BY ALL
