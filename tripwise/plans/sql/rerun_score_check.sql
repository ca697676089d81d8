-- uses: run_scores
SELECT model, metric,
    max(score) FILTER (run = 'first') AS first_score, max(score) FILTER (run = 'rerun') AS rerun_score,
    (first_score = rerun_score) IS TRUE AS identical
FROM run_scores UNPIVOT (score FOR metric IN (COLUMNS(* EXCLUDE (run, model, n_flights))))
GROUP BY model, metric
