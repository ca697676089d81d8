-- uses: split_codes, learn_vocabulary
WITH seen AS (SELECT DISTINCT column_name, category, true AS was_seen FROM split_codes WHERE side = 'train')
SELECT column_name,
    count(DISTINCT category) AS n_test_values,
    count(DISTINCT category) FILTER (category_rank IS NULL) AS n_outside_vocabulary,
    count(DISTINCT category) FILTER (was_seen IS NULL) AS n_never_seen,
    count(*) FILTER (category_rank IS NULL) AS n_other_rows,
    round_even(1e4 * n_other_rows / count(*), 0) / 100 AS other_percent
FROM split_codes LEFT JOIN learn_vocabulary USING (column_name, category) LEFT JOIN seen USING (column_name, category)
WHERE side = 'test'
GROUP BY column_name
