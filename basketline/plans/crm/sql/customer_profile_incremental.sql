-- uses: customer_profile_feed, changed_customers
SELECT * FROM customer_profile_feed
WHERE user_id IN (SELECT user_id FROM changed_customers WHERE mode = 'incremental')
