-- uses: ranked_customer_carts, cart_geography
SELECT
    r.user_id, r.cart_id, g.city, g.postal_code, c.device_method, r.coupon_code,
    max(r.rating) AS last_rating
FROM ranked_customer_carts r
JOIN cart_geography g ON g.cart_id = r.cart_id
JOIN carts c ON c.id = r.cart_id
WHERE r.rank_delivered = 1
GROUP BY ALL
