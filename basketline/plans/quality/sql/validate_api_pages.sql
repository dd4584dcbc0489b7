-- uses: page_arrays
SELECT
    endpoint, run_at, pages, unreadable_pages, empty_pages, len(ids) AS records,
    len(ids) - list_count(ids) AS missing_ids,
    (list_count(ids) - list_unique(ids))::bigint AS repeated_ids
FROM (
    SELECT
        endpoint, run_at, count(*) AS pages, count(*) - count(records) AS unreadable_pages,
        count(*) FILTER (len(records) = 0) AS empty_pages,
        flatten(list([json_extract_string(r, 'id') FOR r IN records])) AS ids
    FROM page_arrays
    WHERE endpoint IN (
        'calls', 'conversations', 'mailboxes', 'marketing_emails', 'survey_people',
        'survey_responses')
    GROUP BY ALL
)
