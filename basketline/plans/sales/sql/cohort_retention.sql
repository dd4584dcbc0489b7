WITH dated AS (
    SELECT
        user_id, date_trunc('month', epoch_ms(date_delivered * 1000))::date AS month,
        min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM carts
    WHERE status = 'delivered' AND user_id IS NOT NULL AND date_delivered IS NOT NULL
)
SELECT
    cohort_month, date_diff('month', cohort_month, month)::int AS months_since,
    count(*) AS orders, count(DISTINCT user_id) AS active_users, cohort_size,
    active_users / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
