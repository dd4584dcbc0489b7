-- uses: file_lines, route_landed_files
WITH markers AS (
    SELECT
        account_id, file_path, max(line_no) AS last_marker,
        try_strptime(
            regexp_extract(arg_min(line_text, line_no), '^# Fecha de inicio: (\d{8})(\D|$)', 1),
            '%Y%m%d')::date AS marked_date
    FROM file_lines
    WHERE line_text ^@ '# Fecha de inicio'
    GROUP BY ALL
)
SELECT *, if(last_marker IS NULL, dates[3], marked_date) AS start_date
FROM file_lines
JOIN route_landed_files USING (account_id, file_path)
LEFT JOIN markers USING (account_id, file_path)
WHERE dataset ^@ 'app_' AND line_no > ifnull(last_marker + 2, 1)
    AND len(cell) = if(last_marker IS NULL, 3, 2) AND start_date IS NOT NULL
    AND regexp_full_match(cell[1], '\d{1,4}') AND (cell[2] IS NULL OR counts[2] IS NOT NULL)
