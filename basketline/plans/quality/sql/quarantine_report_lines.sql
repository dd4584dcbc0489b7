-- uses: ad_and_web_lines
SELECT account_id, file_path, line_no, line_text, reason
FROM ad_and_web_lines
WHERE reason IS NOT NULL
