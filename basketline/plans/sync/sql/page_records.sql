-- uses: page_arrays
SELECT
    endpoint, run_at, page_id, is_history,
    generate_subscripts(records, 1) AS record_no, unnest(records) AS r
FROM (SELECT *, run_at = min(run_at) OVER (PARTITION BY endpoint) AS is_history FROM page_arrays)
