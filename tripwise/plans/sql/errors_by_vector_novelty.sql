-- uses: error_table, split_codes, feature_vectors
WITH new_codes AS (
    SELECT row_id
    FROM split_codes
    WHERE category IS NOT NULL
    QUALIFY bool_and(side = 'test') OVER (PARTITION BY column_name, category)
),
marked AS (
    SELECT model, actual_class, is_correct,
        CASE WHEN row_id IN (FROM new_codes) THEN 'new_code' WHEN in_train THEN 'seen_vector' ELSE 'new_vector' END
            AS novelty
    FROM error_table JOIN feature_vectors USING (row_id)
)
SELECT model, novelty,
    count(*) AS n_flights,
    count(*) FILTER (is_correct) AS n_correct,
    round_even(1e4 * (n_flights - n_correct) / n_flights, 0) / 100 AS error_rate_percent,
    round_even(1e4 * count(*) FILTER (actual_class > 0) / n_flights, 0) / 100 AS actual_delay_rate_percent
FROM marked
GROUP BY model, novelty
