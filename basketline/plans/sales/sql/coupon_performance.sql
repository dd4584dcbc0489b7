WITH delivered AS (
    SELECT
        id, user_id, coalesce(shopper_total_price, total_price, 0) AS value,
        user_id IS NOT NULL AND date_delivered IS NOT NULL AND row_number() OVER (
            PARTITION BY user_id ORDER BY date_delivered NULLS LAST, id) = 1 AS is_first
    FROM carts
    WHERE status = 'delivered'
)
SELECT
    k.id AS coupon_id, code, coupon_type, count(d.id) AS orders,
    count(DISTINCT d.user_id) AS buyers, count(*) FILTER (is_first) AS first_orders,
    ifnull(sum(value), 0)::decimal(18, 2) AS basket_value
FROM coupons k
LEFT JOIN (SELECT DISTINCT * FROM cart_coupons) used ON used.coupon_id = k.id
LEFT JOIN delivered d ON d.id = used.cart_id
GROUP BY ALL
