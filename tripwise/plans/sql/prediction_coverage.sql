-- uses: time_split
WITH test AS (SELECT row_id FROM time_split WHERE side = 'test'),
calls AS (
    SELECT model, row_id, (predicted_class IN (0, 1, 2)) IS TRUE AS is_valid, row_id IN (FROM test) AS in_test
    FROM predictions
),
counts AS (
    SELECT model, count(*) AS n_logged,
        count(*) FILTER (NOT is_valid) AS n_invalid,
        count(*) FILTER (is_valid) - count(DISTINCT row_id) FILTER (is_valid) AS n_superseded,
        count(DISTINCT row_id) FILTER (is_valid AND NOT in_test) AS n_outside_test,
        count(DISTINCT row_id) FILTER (is_valid AND in_test) AS n_scored,
        (SELECT count(*) FROM test) - n_scored AS n_test_missing
    FROM calls
    GROUP BY model
)
SELECT *, n_test_missing = 0 AS is_complete FROM counts
