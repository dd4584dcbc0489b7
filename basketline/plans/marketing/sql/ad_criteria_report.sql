-- uses: file_lines
WITH criteria AS (
    SELECT
        account_id, false AS is_summary, counts[2] AS campaign_id, counts[3] AS ad_group_id,
        counts[4] AS criterion_id, cell[5] AS criteria_type, cell[6] AS criteria,
        cell[7] AS final_urls,
        sum(ifnull(counts[8], 0))::bigint AS impressions,
        sum(ifnull(counts[9], 0))::bigint AS clicks,
        sum(ifnull(amounts[10], 0))::decimal(18, 2) AS cost
    FROM file_lines
    WHERE file_path ^@ 'criteria/' AND line_no > 1 AND len(cell) = 10
        AND dates[1] BETWEEN '2024-01-24' AND '2024-01-30'
        AND list_count(cell[2:4] || cell[8:])
            = list_count(counts[2:4] || counts[8:9]) + list_count(amounts[10:])
    GROUP BY ALL
)
FROM criteria
UNION ALL BY NAME
SELECT
    account_id, true AS is_summary, sum(impressions)::bigint AS impressions,
    sum(clicks)::bigint AS clicks, sum(cost)::decimal(18, 2) AS cost
FROM criteria
GROUP BY account_id
