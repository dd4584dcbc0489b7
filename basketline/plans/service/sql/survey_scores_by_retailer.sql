-- uses: response_records
SELECT
    date_trunc('month', created_at)::date AS survey_month, survey_type, company,
    count(*) AS responses, avg(score) AS avg_score,
    count(*) FILTER (score >= if(survey_type = 'csat', 4, 9)) AS happy,
    count(*) FILTER (score <= if(survey_type = 'csat', 2, 6)) AS unhappy,
    100 * (happy - unhappy) / responses AS net_score
FROM response_records
WHERE is_latest AND survey_type IN ('csat', 'nps') AND score IS NOT NULL AND created_at IS NOT NULL
GROUP BY survey_month, survey_type, company
