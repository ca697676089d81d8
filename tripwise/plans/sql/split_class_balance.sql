-- uses: time_split, delay_classes
WITH counts AS (
    SELECT delay_class, class_name,
        count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test
    FROM delay_classes LEFT JOIN time_split USING (delay_class)
    GROUP BY ALL
)
SELECT *,
    round_even(1e4 * n_train / (SELECT sum(n_train) FROM counts), 0) / 100 AS train_percent,
    round_even(1e4 * n_test / (SELECT sum(n_test) FROM counts), 0) / 100 AS test_percent
FROM counts
