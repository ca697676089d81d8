-- uses: run_scores
SELECT * EXCLUDE (run), row_number() OVER (ORDER BY macro_f1 DESC, model)::INT AS model_rank
FROM run_scores
WHERE run = 'first'
