SELECT
    (SELECT company_name FROM shops WHERE id = c.shop_id) AS company_name, status,
    count(*) AS carts, count(DISTINCT user_id) AS users,
    epoch_ms(max(last_update) * 1000) AS last_update
FROM carts c
GROUP BY ALL
