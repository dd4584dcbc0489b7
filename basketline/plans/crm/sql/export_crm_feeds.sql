-- uses: customer_profile_incremental, delivered_orders_incremental, abandoned_carts_feed
WITH records (mode, feed, user_id) AS (
    SELECT 'all', 'users_data', user_id FROM customer_profile_feed
    UNION ALL
    SELECT 'all', 'carts_data', user_id FROM delivered_orders_feed
    UNION ALL
    SELECT 'all', 'abandoned_carts_data', user_id FROM abandoned_carts_feed
    UNION ALL
    SELECT mode, 'users_data', user_id
    FROM customer_profile_feed JOIN changed_customers USING (user_id)
    UNION ALL
    SELECT mode, 'carts_data', user_id FROM delivered_orders_feed JOIN changed_carts USING (cart_id)
    UNION ALL
    SELECT mode, 'abandoned_carts_data', user_id
    FROM abandoned_carts_feed JOIN export_cutoffs ON epoch(last_update) >= abandoned_from
), exports AS (
    SELECT mode, unnest(['users_data', 'carts_data', 'abandoned_carts_data']) AS feed
    FROM (SELECT unnest(['all', 'incremental', 'day', 'month']) AS mode)
)
SELECT mode, feed, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count
FROM exports LEFT JOIN records USING (mode, feed)
GROUP BY ALL
