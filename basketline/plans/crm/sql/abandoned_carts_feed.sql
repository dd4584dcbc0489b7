-- uses: recent_cart_lines
WITH newest AS (
    SELECT *
    FROM carts
    JOIN (
        SELECT cart_id, list(r ORDER BY product_num) AS l FROM recent_cart_lines r GROUP BY cart_id
    ) ON cart_id = id
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY last_update DESC, len(l) DESC, id DESC) = 1
)
SELECT
    epoch_ms(last_update * 1000) AS last_update, epoch_ms(date_started * 1000) AS date_started,
    user_id, email,
    l[1].name AS name_1, l[1].picture AS picture_1,
    l[1].total_price AS total_price_1, l[1].quantity AS quantity_1,
    l[2].name AS name_2, l[2].picture AS picture_2,
    l[2].total_price AS total_price_2, l[2].quantity AS quantity_2,
    l[3].name AS name_3, l[3].picture AS picture_3,
    l[3].total_price AS total_price_3, l[3].quantity AS quantity_3,
    l[4].name AS name_4, l[4].picture AS picture_4,
    l[4].total_price AS total_price_4, l[4].quantity AS quantity_4,
    l[5].name AS name_5, l[5].picture AS picture_5,
    l[5].total_price AS total_price_5, l[5].quantity AS quantity_5,
    l[6].name AS name_6, l[6].picture AS picture_6,
    l[6].total_price AS total_price_6, l[6].quantity AS quantity_6,
    l[7].name AS name_7, l[7].picture AS picture_7,
    l[7].total_price AS total_price_7, l[7].quantity AS quantity_7,
    l[8].name AS name_8, l[8].picture AS picture_8,
    l[8].total_price AS total_price_8, l[8].quantity AS quantity_8,
    len(l) AS total_products
FROM newest JOIN app_users u ON u.id = user_id
WHERE status = 'started' AND newest.last_update >= epoch(TIMESTAMP '2024-01-29 12:00')
