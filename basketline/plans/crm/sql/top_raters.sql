SELECT c.user_id, floor(max(b.bill_date) / 86400)::bigint * 86400000 AS date_last_rating
FROM shopper_bills b JOIN carts c ON c.id = b.cart_id
WHERE b.rating IS NOT NULL AND c.user_id IS NOT NULL
GROUP BY c.user_id
HAVING first(b.rating ORDER BY b.bill_date DESC NULLS FIRST, b.id DESC) = 5
