-- uses: page_records
SELECT (r->>'id')::bigint AS id, r->>'name' AS name, r->>'email' AS email
FROM page_records
WHERE endpoint = 'mailboxes' AND run_at = (
    SELECT max(run_at) FROM page_arrays WHERE endpoint = 'mailboxes' AND records IS NOT NULL)
