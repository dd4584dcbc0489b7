-- uses: support_backlog_snapshots
SELECT
    active_date, len(ids) AS open_conversations,
    len(ids) - len(list_intersect(ids, previous)) AS entered,
    len(previous) - len(list_intersect(ids, previous)) AS cleared
FROM (
    SELECT
        active_date, list_distinct(list(id)) AS ids,
        lag(ids, 1, []) OVER (ORDER BY active_date) AS previous
    FROM support_backlog_snapshots
    GROUP BY active_date
)
