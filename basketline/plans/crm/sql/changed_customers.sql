-- uses: export_cutoffs, customer_carts, recent_referrals
SELECT mode, id AS user_id
FROM app_users JOIN export_cutoffs ON date_registered >= shopped_from OR last_access >= visited_from
UNION
SELECT mode, user_id
FROM customer_carts JOIN export_cutoffs ON greatest(last_update, date_delivered) >= shopped_from
UNION
SELECT mode, user_id FROM recent_referrals JOIN export_cutoffs ON date_mgm / 1000 >= visited_from
