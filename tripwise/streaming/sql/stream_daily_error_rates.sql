-- uses: error_table
SELECT model, fl_date, count(*) AS n_flights, count(*) FILTER (is_correct) AS n_correct,
    count(*) FILTER (actual_class = 2 AND predicted_class = 0) AS missed_major_delays,
    round_even(1e4 * (n_flights - n_correct) / n_flights, 0) / 100 AS error_rate_percent
FROM error_table
GROUP BY model, fl_date
