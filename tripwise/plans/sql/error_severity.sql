-- uses: error_table
SELECT model, count(*) AS n_flights, count(*) FILTER (is_correct) AS n_correct, n_flights - n_correct AS total_errors,
    count(*) FILTER (predicted_class = 0 AND actual_class > 0) AS missed_delays,
    count(*) FILTER (predicted_class = 0 AND actual_class = 2) AS missed_major_delays,
    count(*) FILTER (predicted_class > 0 AND actual_class = 0) AS false_alarms,
    count(*) FILTER (predicted_class > 0 AND actual_class > 0 AND NOT is_correct) AS wrong_severity,
    round_even(1e4 * total_errors / n_flights, 0) / 100 AS error_percent,
    round_even(1e3 * missed_major_delays / nullif(total_errors, 0), 0) / 10 AS missed_major_percent
FROM error_table
GROUP BY model
