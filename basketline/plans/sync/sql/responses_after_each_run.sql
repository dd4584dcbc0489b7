-- uses: response_batches
WITH RECURSIVE stored AS (
    FROM response_batches WHERE step = 1
    UNION ALL (
        WITH kept AS (
            SELECT * REPLACE (step + 1 AS step) FROM stored s
            WHERE step < (SELECT max(step) FROM response_batches) AND NOT EXISTS (
                FROM response_batches b
                WHERE b.step = s.step + 1 AND b.id = s.id AND b.survey_type = s.survey_type
                    AND b.updated_at <> s.updated_at)
        )
        FROM kept
        UNION ALL
        FROM response_batches ANTI JOIN kept USING (id, survey_type)
        WHERE step IN (SELECT step + 1 FROM stored)
    )
)
FROM stored
