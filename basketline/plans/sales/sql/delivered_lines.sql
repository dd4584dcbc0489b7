SELECT l.*, p.product_id, c.user_id, epoch_ms(c.date_delivered * 1000) AS delivered_at
FROM cart_products l
JOIN carts c ON c.id = l.cart_id AND c.status = 'delivered'
JOIN shop_products p ON p.id = l.product_shop_id AND p.product_id IS NOT NULL
