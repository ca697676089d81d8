-- Each status message once, with a typed date and NaN as null.
SELECT DISTINCT message_id, sent_at,
    if(regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date > '0001', try(fl_date::DATE), NULL) AS fl_date,
    op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, crs_arr_time,
    if(isnan(arr_delay), NULL, arr_delay) AS arr_delay,
    if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
    if(isnan(distance), NULL, distance) AS distance
FROM flight_feed
