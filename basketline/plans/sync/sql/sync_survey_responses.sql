-- uses: responses_after_each_run
SELECT * EXCLUDE step
FROM responses_after_each_run
WHERE step = (SELECT max(step) FROM response_batches)
