-- uses: delivered_orders_incremental
SELECT cart_id, count(*) AS copies, any_value(gmv) AS gmv
FROM (
    FROM delivered_orders_feed
    WHERE cart_id IN (
        SELECT id FROM carts
        WHERE greatest(last_update, date_delivered) >= epoch(TIMESTAMP '2021-02-26'))
    UNION ALL
    FROM delivered_orders_incremental
)
GROUP BY cart_id
