-- uses: file_lines
SELECT
    run_at, epoch_ms(counts[1]) AS created, cell[2] AS id, cell[3] AS recipient, cell[4] AS type,
    counts[5] AS email_campaign_id
FROM file_lines
WHERE file_path ^@ 'email/' AND file_path <> 'email/campaigns.csv' AND line_no > 1
    AND len(cell) = 5 AND list_count([cell[1], cell[5]]) = list_count([counts[1], counts[5]])
