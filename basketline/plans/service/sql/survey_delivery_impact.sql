-- uses: response_records
SELECT survey_type, outcome, count(*) AS responses, avg(score) AS avg_score
FROM (
    SELECT
        r.id, survey_type, score,
        CASE
            WHEN count(c.id) = 0 THEN 'unmatched'
            WHEN max(date_delivered - slot_finish) >= 0 THEN 'late'
            WHEN count(date_delivered - slot_finish) < count(c.id) THEN 'unknown'
            ELSE 'on_time'
        END AS outcome
    FROM response_records r
    LEFT JOIN carts c ON c.cash_order_id::varchar = r.order_id AND c.status = 'delivered'
    WHERE is_latest AND score IS NOT NULL
    GROUP BY r.id, survey_type, score
)
GROUP BY ALL
