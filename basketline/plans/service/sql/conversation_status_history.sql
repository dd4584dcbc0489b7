-- uses: page_records
WITH reported AS (
    SELECT
        (r->>'id')::bigint AS id, r->>'status' AS status, (r->>'modifiedAt')::timestamp AS at_time
    FROM page_records
    WHERE endpoint = 'conversations'
    QUALIFY row_number() OVER (
        PARTITION BY id, at_time ORDER BY run_at DESC, page_id DESC, record_no DESC) = 1
        AND id IS NOT NULL AND at_time IS NOT NULL
), starts AS (
    FROM reported
    WINDOW in_time AS (PARTITION BY id ORDER BY at_time)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT
    id, (row_number() OVER in_time)::int AS period_no, status, at_time AS valid_from,
    lead(at_time) OVER in_time AS valid_to, date_diff('second', valid_from, valid_to) AS seconds
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY at_time)
