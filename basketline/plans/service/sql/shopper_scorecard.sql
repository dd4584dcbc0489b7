SELECT
    shopper_id, date_trunc('month', epoch_ms(date_delivered * 1000))::date AS delivery_month,
    count(*) AS deliveries,
    count(*) FILTER (date_delivered >= slot_finish) AS late,
    count(*) FILTER (id IN (SELECT cart_id FROM cart_products WHERE incidents > 0))
        AS with_incident,
    sum(num_products_taken) FILTER (counted) / nullif(sum(num_products) FILTER (counted), 0)
        AS pick_rate,
    list_count(flatten(list(stars))) AS ratings,
    list_avg(flatten(list(stars))) AS avg_rating
FROM (
    SELECT
        *, num_products + num_products_taken IS NOT NULL AS counted,
        (SELECT list(rating) FROM shopper_bills WHERE cart_id = c.id AND shopper_id = c.shopper_id)
            AS stars
    FROM carts c
)
WHERE status = 'delivered' AND shopper_id IS NOT NULL AND date_delivered IS NOT NULL
GROUP BY shopper_id, delivery_month
