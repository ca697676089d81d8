-- uses: time_split
WITH rates AS (
    SELECT airport_role, airport,
        count(*) AS n_flights,
        round_even(1e4 * count(*) FILTER (delay_class > 0) / n_flights, 0) / 100 AS delayed_percent,
        round_even(1e4 * count(*) FILTER (delay_class = 2) / n_flights, 0) / 100 AS major_percent
    FROM time_split UNPIVOT (airport FOR airport_role IN (origin, dest))
    WHERE side = 'train'
    GROUP BY airport_role, airport
    HAVING n_flights >= 30
)
SELECT *, row_number() OVER (PARTITION BY airport_role ORDER BY delayed_percent DESC, airport)::INT AS rate_rank
FROM rates
