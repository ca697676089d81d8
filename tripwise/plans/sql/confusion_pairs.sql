-- uses: error_table
SELECT model, actual_name, predicted_name, count(*) AS n_errors,
    round_even(1e4 * count(*) / sum(count(*)) OVER (PARTITION BY model), 0) / 100 AS percent_of_all_errors,
    row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, actual_name, predicted_name)::INT AS pair_rank
FROM error_table
WHERE NOT is_correct
GROUP BY model, actual_name, predicted_name
