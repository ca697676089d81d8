-- uses: judged_numbers
SELECT column_name,
    round_even(10 * max(q1), 0) / 10 AS q1,
    round_even(10 * max(q3), 0) / 10 AS q3,
    round_even(10 * max(lower_fence), 0) / 10 AS lower_fence,
    round_even(10 * max(upper_fence), 0) / 10 AS upper_fence,
    count(*) FILTER (is_outlier) AS n_outliers,
    round_even(1e4 * n_outliers / nullif(count(value), 0), 0) / 100 AS outlier_percent
FROM judged_numbers
GROUP BY column_name
