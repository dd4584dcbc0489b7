-- uses: delivered_lines
SELECT
    product_id, count(*) AS lines, count(DISTINCT cart_id) AS carts,
    sum(ifnull(quantity, 0))::bigint AS units,
    sum(ifnull(total_price, 0))::decimal(18, 2) AS revenue,
    count(*) FILTER (incidents > 0) AS incident_lines, incident_lines / lines AS incident_rate
FROM delivered_lines
GROUP BY product_id
