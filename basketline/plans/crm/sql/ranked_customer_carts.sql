-- uses: billed_carts
SELECT
    id AS cart_id, bill_id, user_id, status, rating, company_name, coupon_code, price, discount,
    rank() OVER (
        PARTITION BY user_id
        ORDER BY delivered DESC, ifnull(slot_start, 0) DESC, date_delivered DESC NULLS FIRST,
            last_update DESC NULLS FIRST, id DESC) AS rank_delivered,
    rank() OVER (
        PARTITION BY user_id
        ORDER BY expected_delivering_time DESC NULLS FIRST, last_update DESC NULLS FIRST,
            id DESC) AS rank_expected
FROM billed_carts
