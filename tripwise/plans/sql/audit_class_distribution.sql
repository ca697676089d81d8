-- uses: prepare_flights, delay_classes
WITH counts AS (
    SELECT delay_class, class_name, count(*) AS n_flights, sum(count(*)) OVER () AS n_all,
        max(count(*)) OVER () AS largest, min(count(*)) OVER () AS smallest
    FROM prepare_flights JOIN delay_classes USING (delay_class)
    GROUP BY delay_class, class_name
)
SELECT delay_class, class_name, n_flights, round_even(1e4 * n_flights / n_all, 0) / 100 AS class_percent,
    round_even(1e1 * largest / smallest, 0) / 10 AS imbalance_ratio, largest > 3 * smallest AS imbalanced
FROM counts
