-- Every numeric feature value of the prepared rows, beside its column's allowed range and fences.
-- uses: prepare_flights
WITH cells AS (
    SELECT row_id, column_name, value::DOUBLE AS value
    FROM prepare_flights
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (distance, crs_elapsed_time, month, day_of_week, dep_hour, arr_hour)
    )
),
ranges (column_name, allowed_min, allowed_max) AS (
    VALUES ('distance', 1e0, NULL), ('crs_elapsed_time', 1, NULL), ('month', 1, 12e0), ('day_of_week', 0, 6),
        ('dep_hour', 0, 23), ('arr_hour', 0, 23)
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells
    GROUP BY column_name
)
SELECT *,
    (value < allowed_min OR value > allowed_max) IS TRUE AS is_impossible,
    (value < lower_fence OR value > upper_fence) IS TRUE AS is_outlier
FROM cells JOIN ranges USING (column_name) JOIN fences USING (column_name)
