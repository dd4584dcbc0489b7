-- uses: customer_carts
SELECT c.*, b.id AS bill_id, b.rating
FROM customer_carts c
LEFT JOIN shopper_bills b ON b.cart_id = c.id AND b.shopper_id = c.shopper_id
