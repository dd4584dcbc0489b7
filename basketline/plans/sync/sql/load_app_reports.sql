-- uses: daily_lines
SELECT
    account_id, dataset, report_date AS event_date, start_date, counts[1]::int AS day_index,
    counts[2] AS event_count
FROM daily_lines
WHERE dataset ^@ 'app_'
