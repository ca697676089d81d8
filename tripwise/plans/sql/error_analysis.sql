-- uses: error_table, model_comparison
WITH grouped AS (
    SELECT model, actual_class, is_correct,
        unnest(['op_carrier', 'month', 'origin', 'dep_hour', 'all']) AS dimension,
        unnest([op_carrier, month::TEXT, origin, dep_hour::TEXT, 'all']) AS group_value,
        unnest([25, 20, 25, 10, 1]) AS min_flights
    FROM error_table
    WHERE model = (SELECT model FROM model_comparison WHERE model_rank = 1)
),
rates AS (
    SELECT model, dimension, group_value,
        count(*) AS n_flights,
        count(*) FILTER (is_correct) AS n_correct,
        round_even(1e4 * (n_flights - n_correct) / n_flights, 0) / 100 AS error_rate_percent,
        round_even(1e4 * count(*) FILTER (actual_class > 0) / n_flights, 0) / 100 AS actual_delay_rate_percent
    FROM grouped
    WHERE group_value IS NOT NULL
    GROUP BY model, dimension, group_value, min_flights
    HAVING n_flights >= min_flights
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY error_rate_percent DESC, group_value)::INT AS error_rank
FROM rates
