-- uses: split_codes
WITH counts AS (
    SELECT column_name, category, count(*) AS n_flights FROM split_codes WHERE side = 'train' GROUP BY ALL
),
kept AS (
    SELECT *, count(category) OVER same AS n_distinct, sum(n_flights) OVER same AS n_rows,
        row_number() OVER (same ORDER BY category IS NULL, n_flights DESC, category)::INT AS category_rank
    FROM counts
    WINDOW same AS (PARTITION BY column_name)
    QUALIFY category IS NOT NULL AND category_rank <= if(column_name = 'op_carrier', 15, 30)
)
SELECT column_name, category, category_rank, n_flights, n_distinct,
    round_even(1e3 * sum(n_flights) OVER (PARTITION BY column_name) / n_rows, 0) / 10 AS coverage_percent
FROM kept
