-- uses: split_numbers
WITH filled AS (
    SELECT *, median(value) OVER (PARTITION BY column_name) AS fill FROM split_numbers WHERE side = 'train'
)
SELECT column_name, count(*) - count(value) AS n_missing, max(fill) AS fill_value,
    avg(coalesce(value, fill)) AS mean_value, coalesce(nullif(stddev_samp(coalesce(value, fill)), 0), 1) AS std_value
FROM filled
GROUP BY column_name
