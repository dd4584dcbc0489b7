-- uses: call_records
SELECT
    started_at::date AS call_date, (number->>'id')::bigint AS line_id,
    count(*) AS calls, count(wait) AS answered, count(wait) / count(*) AS answer_rate,
    avg(wait) AS avg_wait,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 9 + 9) // 10] AS p90_wait
FROM (SELECT *, date_diff('second', started_at, answered_at) AS wait FROM call_records)
WHERE is_latest AND direction = 'inbound' AND started_at IS NOT NULL
GROUP BY ALL
