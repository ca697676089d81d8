-- uses: split_numbers, learn_numeric_settings
WITH filled AS (SELECT *, median(value) OVER (PARTITION BY column_name) AS fill FROM split_numbers),
suspect AS (
    SELECT column_name,
        [max(fill), avg(coalesce(value, fill)), coalesce(nullif(stddev_samp(coalesce(value, fill)), 0), 1)] AS learned
    FROM filled
    GROUP BY column_name
),
pairs AS (
    SELECT column_name, unnest(['median', 'mean', 'std']) AS statistic, unnest(learned) AS suspect_value,
        unnest([fill_value, mean_value, std_value]) AS train_value
    FROM suspect JOIN learn_numeric_settings USING (column_name)
)
SELECT *, (abs(suspect_value - train_value) <= 1e-8 + 1e-5 * abs(train_value)) IS TRUE AS is_match FROM pairs
