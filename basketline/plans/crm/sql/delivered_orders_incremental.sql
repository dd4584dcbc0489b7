-- uses: delivered_orders_feed, changed_carts
SELECT * FROM delivered_orders_feed
WHERE cart_id IN (SELECT cart_id FROM changed_carts WHERE mode = 'incremental')
