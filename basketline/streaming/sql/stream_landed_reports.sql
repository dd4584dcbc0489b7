-- uses: ad_and_web_lines
SELECT
    account_id, file_path, line_no, dates[1] AS event_date, cell[2] AS channel,
    counts[3] AS sessions
FROM ad_and_web_lines
WHERE is_web AND reason IS NULL
