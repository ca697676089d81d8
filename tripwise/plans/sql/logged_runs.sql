SELECT 'first' AS run, * FROM predictions UNION ALL BY NAME SELECT 'rerun' AS run, * FROM predictions_rerun
