-- uses: delivered_orders_feed, customer_totals
SELECT
    user_id, count(*) AS orders, count(*) - count(o.gmv) AS null_gmv_orders,
    sum(ifnull(o.gmv, 0))::decimal(18, 2) AS orders_gmv, t.gmv AS profile_gmv,
    (orders_gmv - profile_gmv)::decimal(18, 2) AS difference
FROM delivered_orders_feed o JOIN customer_totals t USING (user_id)
GROUP BY user_id, t.gmv
HAVING difference <> 0 OR null_gmv_orders > 0
