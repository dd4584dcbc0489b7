-- uses: daily_lines
SELECT account_id, report_date AS event_date, cell[2] AS channel, counts[3] AS sessions
FROM daily_lines
WHERE dataset = 'web_analytics'
