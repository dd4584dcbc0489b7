-- uses: response_records
SELECT
    page_id, record_no::int AS record_no, nullif(id, '') AS id, score,
    nullif(comment, '') AS comment, created_at, additional_answers
FROM response_records
