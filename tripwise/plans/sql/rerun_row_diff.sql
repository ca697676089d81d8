-- uses: logged_runs
SELECT model, row_id, predicted_class,
    count(*) FILTER (run = 'first') AS n_first, count(*) FILTER (run = 'rerun') AS n_rerun
FROM logged_runs
GROUP BY model, row_id, predicted_class
HAVING n_first <> n_rerun
