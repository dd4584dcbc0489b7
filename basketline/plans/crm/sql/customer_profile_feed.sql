-- uses: customer_totals, customer_order_flags, recent_referrals, top_raters
SELECT
    user_id, service_available, city, postal_code, ors, first_order_date, last_order_date,
    last_deal_date, price, discount, gmv, device_method, avg_cart, coupon_code, last_rating,
    phone, email, email_subscribed, email_verified,
    floor(date_joined / 86400)::bigint * 86400000 AS date_joined,
    trim(concat(first_name, ' ', surname), ' ') AS full_name,
    locale,
    ifnull(pending, 0) AS wallet, currency AS wallet_currency, code AS member_get_member_code,
    ifnull(days_without_ors, 999) AS days_without_ors,
    multitienda, last_with_markup, express, last_not_otd, last_canceled, last_order_incidence,
    date_mgm,
    user_id IN (SELECT user_id FROM top_raters) AS last_rating_5,
    date_last_rating
FROM (SELECT * RENAME (id AS user_id) FROM app_users)
LEFT JOIN customer_totals USING (user_id)
LEFT JOIN customer_last_order USING (user_id)
LEFT JOIN customer_order_flags USING (user_id)
LEFT JOIN recent_referrals USING (user_id)
LEFT JOIN top_raters USING (user_id)
LEFT JOIN (
    FROM coupons WHERE coupon_type = 'person' AND user_id IN (SELECT user_id FROM customer_totals)
) USING (user_id)
WHERE email IS NOT NULL OR phone IS NOT NULL
