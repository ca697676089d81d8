-- uses: error_table
WITH rates AS (
    SELECT model, origin,
        count(*) AS n_flights,
        count(*) FILTER (is_correct) AS n_correct,
        round_even(1e4 * (n_flights - n_correct) / n_flights, 0) / 100 AS error_rate_percent,
        round_even(1e4 * count(*) FILTER (actual_class > 0) / n_flights, 0) / 100 AS actual_delay_rate_percent
    FROM error_table
    WHERE origin IS NOT NULL
    GROUP BY model, origin
    HAVING n_flights >= 25
)
SELECT model, origin,
    row_number() OVER (PARTITION BY model ORDER BY error_rate_percent DESC, origin)::INT AS error_rank,
    * EXCLUDE (model, origin)
FROM rates
QUALIFY error_rank <= 10
