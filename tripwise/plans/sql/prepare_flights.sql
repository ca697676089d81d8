WITH typed AS (
    SELECT row_id,
        if(regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date > '0001', try(fl_date::DATE), NULL) AS fl_date,
        op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, crs_arr_time,
        if(isnan(arr_delay), NULL, arr_delay) AS arr_delay,
        if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
        if(isnan(distance), NULL, distance) AS distance,
        if(isnan(unnamed_27), NULL, unnamed_27) AS unnamed_27
    FROM flights
)
SELECT *,
    CASE WHEN arr_delay > 60 THEN 2 WHEN arr_delay >= 15 THEN 1 ELSE 0 END AS delay_class,
    month(fl_date)::INT AS month,
    (isodow(fl_date) - 1)::INT AS day_of_week,
    (floor(crs_dep_time / 100)::INT % 24 + 24) % 24 AS dep_hour,
    (floor(crs_arr_time / 100)::INT % 24 + 24) % 24 AS arr_hour
FROM typed
WHERE fl_date IS NOT NULL AND arr_delay IS NOT NULL
