-- uses: referrals
SELECT owner AS user_id, max(date_delivered) // 86400 * 86400000 AS date_mgm
FROM referrals
WHERE date_delivered >= epoch(TIMESTAMP '2024-01-24')
GROUP BY owner
