SELECT
    user_id, count(*) AS ors,
    sum(list_sum([0, shopper_total_price, delivery_price, -total_price_discount,
        -delivery_price_discount]))::decimal(18, 2) AS gmv,
    epoch_ms(min(date_delivered) * 1000) AS first_delivered,
    epoch_ms(max(date_delivered) * 1000) AS last_delivered
FROM carts
WHERE status = 'delivered' AND user_id IS NOT NULL
GROUP BY user_id
