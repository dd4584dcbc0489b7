SELECT mode, epoch(COLUMNS(* EXCLUDE mode)::timestamp)
FROM (VALUES
    ('incremental', '2024-01-31 06:00', '2024-01-31 06:00', '2024-01-31 11:00', '2024-01-30 12:00'),
    ('day', '2024-01-30 00:00', '2024-01-30 12:00', '2024-01-30 12:30', '2024-01-29 12:00'),
    ('month', '2024-01-01 00:00', '2024-01-01 12:00', '2024-01-01 12:30', '2024-01-29 12:00')
) AS cutoffs (mode, shopped_from, visited_from, orders_from, abandoned_from)
