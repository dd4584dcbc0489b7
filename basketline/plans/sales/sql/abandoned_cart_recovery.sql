WITH recoveries AS (
    SELECT DISTINCT ON (a.id)
        a.id AS cart_id, a.user_id, b.id AS recovered_cart_id,
        b.finish_datetime - a.last_update AS seconds_to_recovery
    FROM carts a
    LEFT JOIN (FROM carts WHERE status = 'delivered') b
        ON b.user_id = a.user_id
        AND b.finish_datetime BETWEEN a.last_update + 1 AND a.last_update + 604800
    WHERE a.status = 'started' AND a.user_id IS NOT NULL AND a.last_update IS NOT NULL
    ORDER BY b.finish_datetime, b.id
), contents AS (
    SELECT cart_id, list_distinct(list(product_shop_id)) AS listings FROM cart_products GROUP BY ALL
)
SELECT
    r.*,
    if(recovered_cart_id IS NULL, NULL, ifnull(len(list_intersect(a.listings, b.listings)), 0))
        AS shared_products
FROM recoveries r
LEFT JOIN contents a ON a.cart_id = r.cart_id
LEFT JOIN contents b ON b.cart_id = r.recovered_cart_id
