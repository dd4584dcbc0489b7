-- uses: billed_carts, clean_postal_codes
WITH priced AS (
    SELECT * REPLACE (
        (coalesce(shopper_total_price, total_price, 0) + delivery_price)::decimal(18, 2) AS price,
        (ifnull(total_price_discount, 0) + delivery_price_discount)::decimal(18, 2) AS discount)
    FROM billed_carts
    WHERE delivered
)
SELECT
    c.id AS cart_id, user_id, postal_code, currency, device_method, status, city,
    ifnull(num_products_taken, num_products) AS products,
    company_name AS company, coupon_code, price, discount,
    (price - discount)::decimal(18, 2) AS gmv,
    floor(last_update / 86400)::bigint * 86400000 AS last_update,
    rating,
    floor(date_delivered / 86400)::bigint * 86400000 AS delivered_date,
    email AS user_email
FROM priced c
JOIN app_users u ON u.id = c.user_id AND (email IS NOT NULL OR phone IS NOT NULL)
LEFT JOIN clean_postal_codes p ON p.id = c.postalcode_id
