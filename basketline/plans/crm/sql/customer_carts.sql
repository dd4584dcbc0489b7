SELECT
    c.*, s.company_id, s.company_name,
    c.status = 'delivered' AS delivered,
    (delivered::int * (ifnull(shopper_total_price, 0) + ifnull(delivery_price, 0)))::decimal(18, 2)
        AS price,
    (delivered::int * (ifnull(total_price_discount, 0) + ifnull(delivery_price_discount, 0)))
        ::decimal(18, 2) AS discount,
    (SELECT max(code) FROM coupons
     WHERE id IN (SELECT coupon_id FROM cart_coupons WHERE cart_id = c.id)) AS coupon_code
FROM carts c LEFT JOIN shops s ON s.id = c.shop_id
WHERE c.status <> 'deleted' AND c.user_id IN (SELECT id FROM app_users)
