-- uses: file_lines, route_landed_files
SELECT
    *,
    dataset = 'web_analytics' AS is_web,
    CASE
        WHEN len(cell) <> if(is_web, 3, 5) THEN 'cell_count'
        WHEN dates[1] IS NULL THEN 'bad_date'
        WHEN list_count(cell[3:]) > list_count(counts[3:4]) + list_count(amounts[5:])
            THEN 'bad_number'
    END AS reason
FROM file_lines JOIN route_landed_files USING (account_id, file_path)
WHERE line_no > MAP {'search_ads': 3, 'social_ads': 2, 'web_analytics': 7}[dataset]
