WITH gaps AS (
    SELECT *, date_changed - lag(date_changed) OVER (PARTITION BY cart_id ORDER BY date_changed)
        AS gap
    FROM cart_products
    WHERE cart_id IS NOT NULL AND date_changed IS NOT NULL
)
SELECT
    cart_id, epoch_ms(min(date_changed) * 1000) AS session_start,
    epoch_ms(max(date_changed) * 1000) AS session_end, count(*) AS lines,
    sum(ifnull(total_price, 0))::decimal(18, 2) AS total_price
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY cart_id ORDER BY date_changed)
        AS session
    FROM gaps
)
GROUP BY cart_id, session
