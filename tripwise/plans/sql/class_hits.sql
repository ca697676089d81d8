-- uses: matched_calls
SELECT run, model, delay_class,
    count(*) FILTER (actual_class = delay_class) AS n_actual,
    count(*) FILTER (predicted_class = delay_class) AS n_predicted,
    count(*) FILTER (actual_class = delay_class AND is_correct) AS hits,
    2 * hits / nullif(n_actual + n_predicted, 0) AS class_f1
FROM (SELECT *, unnest([0, 1, 2]) AS delay_class FROM matched_calls)
GROUP BY run, model, delay_class
