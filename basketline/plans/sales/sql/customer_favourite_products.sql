-- uses: delivered_lines
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY orders DESC, units DESC, product_id)::int
        AS position,
    * EXCLUDE user_id
FROM (
    SELECT
        user_id, product_id, count(DISTINCT cart_id) AS orders,
        sum(ifnull(quantity, 0))::bigint AS units, max(delivered_at) AS last_bought
    FROM delivered_lines
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 8
