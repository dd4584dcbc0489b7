-- uses: abandoned_carts_feed
SELECT * FROM abandoned_carts_feed WHERE last_update >= TIMESTAMP '2024-01-30 12:00'
