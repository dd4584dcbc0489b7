-- uses: ad_and_web_lines, app_lines
WITH good AS (
    SELECT *, dates[1] AS report_date FROM ad_and_web_lines WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, start_date + counts[1]::int AS report_date FROM app_lines
), batch AS (
    FROM good
    WHERE selected
    QUALIFY report_date >=
        date_trunc('month', max(report_date) OVER (PARTITION BY account_id, dataset, run_at))
)
FROM batch
QUALIFY run_at = max(run_at) OVER (PARTITION BY account_id, dataset, report_date)
