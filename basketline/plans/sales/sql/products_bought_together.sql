-- uses: delivered_lines
WITH items AS (
    SELECT cart_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM delivered_lines
    GROUP BY cart_id, product_id
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    together * (SELECT count(DISTINCT cart_id) FROM items) / (baskets_a * baskets_b) AS lift
FROM items a JOIN items b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING together >= 3
