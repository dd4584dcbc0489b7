-- uses: billed_carts
WITH summed AS (
    SELECT
        user_id,
        count(*) FILTER (delivered) AS ors,
        floor(min(date_delivered) / 86400)::bigint * 86400000 AS first_order_date,
        floor(max(date_delivered) / 86400)::bigint * 86400000 AS last_order_date,
        floor(max(last_update) / 86400)::bigint * 86400000 AS last_deal_date,
        sum(price)::decimal(18, 2) AS price,
        sum(discount)::decimal(18, 2) AS discount,
        sum(price - discount)::decimal(18, 2) AS gmv,
        count(DISTINCT company_id) FILTER (delivered) AS retailers,
        DATE '2024-01-31' - epoch_ms(last_order_date)::date AS idle
    FROM billed_carts
    GROUP BY user_id
)
SELECT
    * EXCLUDE (retailers, idle),
    -- Whole cents keep the rounding of halves exact.
    (sign(gmv) * ((abs(gmv) * 200)::bigint + ors) // (2 * nullif(ors, 0)) * 0.01)::decimal(18, 2)
        AS avg_cart,
    if(idle <= 100, idle, 999)::int AS days_without_ors,
    retailers > 1 AS multitienda
FROM summed
