-- uses: page_records
SELECT
    run_at, page_id, record_no,
    (r->>'id') IS NOT NULL AND (r->>'survey_type') IS NOT NULL AND row_number() OVER (
        PARTITION BY r->>'id', r->>'survey_type'
        ORDER BY run_at DESC, page_id DESC, record_no DESC) = 1 AS is_latest,
    r->>'id' AS id, r->>'person' AS person, r->>'survey_type' AS survey_type,
    (r->>'score')::int AS score, r->>'comment' AS comment, r->>'permalink' AS permalink,
    epoch_ms((r->>'created_at')::bigint * 1000) AS created_at,
    epoch_ms((r->>'updated_at')::bigint * 1000) AS updated_at,
    r->>'/person_properties/Delighted Source' AS source,
    r->>'/person_properties/agent' AS agent,
    r->>'/person_properties/company' AS company,
    r->>'/person_properties/is_multicart' AS is_multicart,
    r->>'/person_properties/order_id' AS order_id,
    r->>'/person_properties/service' AS service,
    r->>'notes' AS notes, r->>'tags' AS tags, r->>'additional_answers' AS additional_answers
FROM page_records
WHERE endpoint = 'survey_responses'
