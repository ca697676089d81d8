-- uses: time_split
WITH grouped AS (
    SELECT delay_class,
        unnest(['op_carrier', 'dep_hour', 'month', 'all']) AS dimension,
        unnest([op_carrier, dep_hour::TEXT, month::TEXT, 'all']) AS group_value,
        unnest([50, 20, 20, 1]) AS min_flights
    FROM time_split
    WHERE side = 'train'
),
rates AS (
    SELECT dimension, group_value,
        count(*) AS n_flights,
        round_even(1e4 * count(*) FILTER (delay_class > 0) / n_flights, 0) / 100 AS delayed_percent,
        round_even(1e4 * count(*) FILTER (delay_class = 2) / n_flights, 0) / 100 AS major_percent
    FROM grouped
    WHERE group_value IS NOT NULL
    GROUP BY dimension, group_value, min_flights
    HAVING n_flights >= min_flights
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY delayed_percent DESC, group_value)::INT AS rate_rank
FROM rates
