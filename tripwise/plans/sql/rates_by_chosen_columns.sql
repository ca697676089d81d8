-- uses: error_table, time_split
WITH grouped AS (
    SELECT row_id, side, delay_class,
        unnest(['day_of_week', 'arr_hour', 'crs_dep_time', 'dest']) AS column_name,
        unnest([day_of_week::TEXT, arr_hour::TEXT, crs_dep_time::TEXT, dest]) AS group_value
    FROM time_split
),
train AS (
    SELECT column_name, group_value, count(*) AS n,
        if(n >= 30, round_even(1e4 * count(*) FILTER (delay_class > 0) / n, 0) / 100, NULL) AS delayed,
        if(n >= 30, round_even(1e4 * count(*) FILTER (delay_class = 2) / n, 0) / 100, NULL) AS major
    FROM grouped
    WHERE side = 'train'
    GROUP BY column_name, group_value
),
test AS (
    SELECT model, column_name, group_value,
        count(*) AS n_flights,
        count(*) FILTER (is_correct) AS n_correct,
        round_even(1e4 * (n_flights - n_correct) / n_flights, 0) / 100 AS error_rate_percent,
        round_even(1e4 * count(*) FILTER (actual_class > 0) / n_flights, 0) / 100 AS actual_delay_rate_percent
    FROM error_table JOIN grouped USING (row_id)
    WHERE group_value IS NOT NULL
    GROUP BY model, column_name, group_value
    HAVING n_flights >= 25
)
SELECT model, column_name, group_value,
    coalesce(n, 0) AS n_train, delayed AS train_delayed_percent, major AS train_major_percent,
    n_flights, n_correct, error_rate_percent, actual_delay_rate_percent,
    row_number() OVER (PARTITION BY model, column_name ORDER BY error_rate_percent DESC, group_value)::INT AS error_rank
FROM test LEFT JOIN train USING (column_name, group_value)
