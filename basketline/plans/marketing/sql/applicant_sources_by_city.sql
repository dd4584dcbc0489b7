-- uses: sync_applicants
SELECT
    city, source, count(*) AS applicants,
    applicants / sum(applicants) OVER (PARTITION BY city) AS city_share,
    rank() OVER (PARTITION BY city ORDER BY applicants DESC)::int AS source_rank
FROM (SELECT DISTINCT * FROM sync_applicants)
GROUP BY city, source
