-- uses: prepare_flights
WITH counts AS (
    SELECT (SELECT count(*) FROM prepare_flights) AS n_rows, count(*) AS n_distinct
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM prepare_flights)
)
SELECT *, n_rows - n_distinct AS n_duplicates,
    round_even(1e5 * n_duplicates / nullif(n_rows, 0), 0) / 1000 AS duplicate_percent
FROM counts
