-- uses: responses_after_each_run
SELECT
    s.id, s.survey_type, s.score AS score_old, b.score AS score_new,
    s.comment AS comment_old, b.comment AS comment_new,
    s.additional_answers->>'/0/question' AS additional_answers_question_old,
    b.additional_answers->>'/0/question' AS additional_answers_question_new,
    s.additional_answers->>'/0/text' AS additional_answers_text_old,
    b.additional_answers->>'/0/text' AS additional_answers_text_new,
    s.updated_at AS updated_at_old, b.updated_at AS updated_at_new
FROM responses_after_each_run s JOIN response_batches b USING (id, survey_type)
WHERE b.step = s.step + 1 AND b.updated_at <> s.updated_at
