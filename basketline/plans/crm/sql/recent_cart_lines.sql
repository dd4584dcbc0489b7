SELECT
    l.id AS line_id, cart_id,
    row_number() OVER (PARTITION BY cart_id ORDER BY date_changed DESC NULLS FIRST, l.id DESC)::int
        AS product_num,
    product_name AS name,
    format('https://img.example/products/{}/{}', p.picture[:2], p.picture) AS picture,
    total_price, quantity
FROM cart_products l
JOIN shop_products p ON p.id = l.product_shop_id AND picture_id IS NOT NULL
WHERE cart_id IN (SELECT id FROM carts WHERE last_update >= epoch(TIMESTAMP '2024-01-21'))
