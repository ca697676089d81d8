-- uses: latest_messages
SELECT fl_date, op_carrier, count(*) AS n_flights,
    round_even(1e4 * count(*) FILTER (arr_delay >= 15) / n_flights, 0) / 100 AS delayed_percent,
    round_even(1e4 * count(*) FILTER (arr_delay > 60) / n_flights, 0) / 100 AS major_percent
FROM latest_messages
WHERE arr_delay IS NOT NULL
GROUP BY fl_date, op_carrier
