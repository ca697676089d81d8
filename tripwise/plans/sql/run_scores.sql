-- uses: class_hits
SELECT run, model, sum(n_actual)::BIGINT AS n_flights,
    round_even(1e4 * sum(hits) / n_flights, 0) / 1e4 AS accuracy,
    round_even(round(1e4 * avg(class_f1), 9), 0) / 1e4 AS macro_f1,
    round_even(round(1e4 * sum(class_f1 * n_actual) / n_flights, 9), 0) / 1e4 AS weighted_f1,
    round_even(max(1e4 * hits / greatest(n_actual, 1)) FILTER (delay_class = 0), 0) / 1e4 AS recall_on_time,
    round_even(max(1e4 * hits / greatest(n_actual, 1)) FILTER (delay_class = 1), 0) / 1e4 AS recall_minor,
    round_even(max(1e4 * hits / greatest(n_actual, 1)) FILTER (delay_class = 2), 0) / 1e4 AS recall_major
FROM class_hits
GROUP BY run, model
