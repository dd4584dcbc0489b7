-- uses: sync_survey_responses, response_edits
SELECT
    id, survey_type, count(*) AS stored_rows, max(score) AS score, max(updated_at) AS updated_at,
    (SELECT count(*) FROM response_edits WHERE id = r.id AND survey_type = r.survey_type) AS changes
FROM sync_survey_responses r
WHERE id IS NOT NULL AND survey_type IS NOT NULL
GROUP BY id, survey_type
