SELECT company_id, currency, list(value ORDER BY value) AS basket_values
FROM (SELECT *, ifnull(shopper_total_price, total_price) AS value FROM carts) c
LEFT JOIN shops s ON s.id = c.shop_id
WHERE status = 'delivered' AND value IS NOT NULL
GROUP BY ALL
