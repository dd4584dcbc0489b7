-- uses: response_edits
SELECT * EXCLUDE survey_type FROM response_edits
