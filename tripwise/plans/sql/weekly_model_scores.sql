-- uses: error_table
WITH per_class AS (
    SELECT model, date_trunc('week', fl_date)::DATE AS week_start, delay_class,
        count(*) FILTER (actual_class = delay_class) AS n_actual,
        count(*) FILTER (predicted_class = delay_class) AS n_predicted,
        count(*) FILTER (actual_class = delay_class AND is_correct) AS hits
    FROM (SELECT *, unnest([0, 1, 2]) AS delay_class FROM error_table)
    GROUP BY model, week_start, delay_class
),
weeks AS (
    SELECT model, week_start, sum(n_actual)::BIGINT AS n_flights,
        round_even(1e4 * sum(hits) / n_flights, 0) / 1e4 AS accuracy,
        round_even(round(avg(2e4 * hits / nullif(n_actual + n_predicted, 0)), 9), 0) / 1e4 AS macro_f1,
        round_even(1e4 * sum(n_actual) FILTER (delay_class > 0) / n_flights, 0) / 1e4 AS delay_share
    FROM per_class
    GROUP BY model, week_start
)
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY macro_f1 DESC, model)::INT AS week_rank FROM weeks
