-- uses: referrals
WITH RECURSIVE referrers AS (
    SELECT u.id AS user_id, first(owner ORDER BY date_delivered, cart_id, owner) AS referrer_id
    FROM app_users u LEFT JOIN referrals ON buyer = u.id
    GROUP BY u.id
), reached AS (
    SELECT user_id, user_id AS root_id, 0 AS depth FROM referrers WHERE referrer_id IS NULL
    UNION ALL
    SELECT r.user_id, above.root_id, above.depth + 1
    FROM reached above JOIN referrers r ON r.referrer_id = above.user_id
)
SELECT * FROM referrers LEFT JOIN reached USING (user_id)
