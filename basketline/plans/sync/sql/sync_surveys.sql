-- uses: sync_survey_responses, survey_change_log, sync_survey_people
SELECT table_name, row_count, id_count, row_count - with_id AS null_ids
FROM (
    SELECT 'responses', count(*), count(DISTINCT id), count(id) FROM sync_survey_responses
    UNION ALL
    SELECT 'changes', count(*), count(DISTINCT id), count(id) FROM survey_change_log
    UNION ALL
    SELECT 'people', count(*), count(DISTINCT id), count(id) FROM sync_survey_people
) AS sizes (table_name, row_count, id_count, with_id)
