-- uses: addressed_events
WITH daily AS (
    SELECT DISTINCT type, created::date AS day, address
    FROM addressed_events
    WHERE type IS NOT NULL AND created IS NOT NULL AND address IS NOT NULL
)
SELECT week.type AS event_type, week.day AS event_date, count(DISTINCT address) AS reach
FROM (SELECT DISTINCT type, day FROM daily) week
JOIN daily ON daily.type = week.type AND daily.day BETWEEN week.day - 6 AND week.day
GROUP BY ALL
