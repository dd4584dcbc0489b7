-- uses: customer_last_order, cart_service_flags
SELECT
    o.user_id,
    o.user_id IN (SELECT user_id FROM cart_geography WHERE serviceable) AS service_available,
    o.user_id IN (SELECT user_id FROM cart_service_flags WHERE express) AS express,
    c.delivered AND (f.otd IS FALSE OR f.has_reschedules) AS last_not_otd,
    c.delivered AND (f.has_incidence OR f.has_other_incidence OR f.has_product_incidence)
        AS last_order_incidence,
    if(c.delivered, c.company_name NOT IN ('Lidl', 'Carrefour', 'Makro'), NULL) AS last_with_markup,
    o.user_id IN (
        SELECT user_id FROM ranked_customer_carts WHERE rank_expected = 1 AND status = 'canceled'
    ) AS last_canceled
FROM customer_last_order o
JOIN customer_carts c ON c.id = o.cart_id
JOIN cart_service_flags f ON f.cart_id = o.cart_id
