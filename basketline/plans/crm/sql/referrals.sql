SELECT c.id AS cart_id, c.user_id AS buyer, k.user_id AS owner, c.date_delivered
FROM carts c
JOIN cart_coupons used ON used.cart_id = c.id
JOIN coupons k ON k.id = used.coupon_id
WHERE c.status = 'delivered' AND c.date_delivered IS NOT NULL
    AND k.coupon_type = 'person' AND buyer <> owner AND owner IN (SELECT id FROM app_users)
