-- uses: prepare_flights
WITH counts AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id))) FROM prepare_flights)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values
)
SELECT column_name, n_rows - n_values AS missing_count,
    round_even(1e5 * missing_count / nullif(n_rows, 0), 0) / 1000 AS missing_percent,
    row_number() OVER (ORDER BY n_values, column_name)::INT AS missing_rank
FROM counts
