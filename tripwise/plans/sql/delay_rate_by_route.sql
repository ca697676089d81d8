-- uses: time_split
WITH rates AS (
    SELECT origin, dest,
        count(*) AS n_flights,
        round_even(1e4 * count(*) FILTER (delay_class > 0) / n_flights, 0) / 100 AS delayed_percent,
        round_even(1e4 * count(*) FILTER (delay_class = 2) / n_flights, 0) / 100 AS major_percent
    FROM time_split
    WHERE side = 'train' AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY origin, dest
    HAVING n_flights >= 30
)
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY delayed_percent DESC, dest)::INT AS rate_rank FROM rates
