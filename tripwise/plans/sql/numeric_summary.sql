-- uses: split_numbers
SELECT column_name, count(value) AS n_values,
    round_even(100 * sum(value) / count(value), 0) / 100 AS mean_value,
    round_even(100 * stddev_samp(value), 0) / 100 AS std_value,
    round_even(100 * min(value), 0) / 100 AS min_value,
    round_even(100 * quantile_cont(value, 0.25), 0) / 100 AS q1,
    round_even(100 * median(value), 0) / 100 AS median_value,
    round_even(100 * quantile_cont(value, 0.75), 0) / 100 AS q3,
    round_even(100 * max(value), 0) / 100 AS max_value
FROM split_numbers
WHERE side = 'train'
GROUP BY column_name
