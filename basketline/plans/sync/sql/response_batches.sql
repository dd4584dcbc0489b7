-- uses: response_records
SELECT
    dense_rank() OVER (ORDER BY run_at) AS step,
    * EXCLUDE (run_at, page_id, record_no, is_latest) REPLACE (comment[:499] AS comment)
FROM response_records
