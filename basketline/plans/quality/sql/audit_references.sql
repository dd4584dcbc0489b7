WITH links (link, pointers, ids) AS (
    SELECT 'carts.user_id', list(user_id), (SELECT list(id) FROM app_users) FROM carts
    UNION ALL
    SELECT 'coupons.user_id', list(user_id), (SELECT list(id) FROM app_users) FROM coupons
    UNION ALL
    SELECT 'carts.shop_id', list(shop_id), (SELECT list(id) FROM shops) FROM carts
    UNION ALL
    SELECT 'carts.postalcode_id', list(postalcode_id), (SELECT list(id) FROM postalcodes) FROM carts
    UNION ALL
    SELECT 'app_users.postalcode_id', list(postalcode_id), (SELECT list(id) FROM postalcodes)
    FROM app_users
    UNION ALL
    SELECT 'cart_products.cart_id', list(cart_id), (SELECT list(id) FROM carts) FROM cart_products
    UNION ALL
    SELECT 'shopper_bills.cart_id', list(cart_id), (SELECT list(id) FROM carts) FROM shopper_bills
    UNION ALL
    SELECT 'cart_coupons.cart_id', list(cart_id), (SELECT list(id) FROM carts) FROM cart_coupons
    UNION ALL
    SELECT
        'cart_products.product_shop_id', list(product_shop_id), (SELECT list(id) FROM shop_products)
    FROM cart_products
    UNION ALL
    SELECT 'cart_coupons.coupon_id', list(coupon_id), (SELECT list(id) FROM coupons)
    FROM cart_coupons
), dangling AS (
    SELECT link, count(value) AS uses, count(DISTINCT value) AS different
    FROM (SELECT link, unnest(pointers) AS value FROM links)
    ANTI JOIN (SELECT link, unnest(ids) AS value FROM links) USING (link, value)
    GROUP BY link
)
SELECT
    link, ifnull(len(pointers), 0) AS row_count,
    ifnull(len(pointers) - list_count(pointers), 0) AS null_rows,
    ifnull(uses, 0) AS dangling_rows, ifnull(different, 0) AS dangling_values
FROM links LEFT JOIN dangling USING (link)
