-- uses: polled_events, listed_campaigns
WITH RECURSIVE batch AS (
    SELECT dense_rank() OVER (ORDER BY run_at) AS step, * EXCLUDE run_at
    FROM polled_events e
    WHERE EXISTS (
        FROM listed_campaigns c
        WHERE c.email_campaign_id = e.email_campaign_id AND c.run_at <= e.run_at)
), stored AS (
    FROM batch WHERE step = 1
    UNION ALL (
        SELECT * REPLACE (step + 1 AS step) FROM stored WHERE step < (SELECT max(step) FROM batch)
        UNION ALL
        SELECT batch.*
        FROM batch
        JOIN (SELECT max(step) AS done, max(created) AS newest FROM stored) ON step = done + 1
        ANTI JOIN stored USING (created, recipient, type, email_campaign_id)
        WHERE newest IS NULL OR batch.created >= newest - INTERVAL 4 HOURS
    )
)
SELECT * EXCLUDE step FROM stored WHERE step = (SELECT max(step) FROM batch)
