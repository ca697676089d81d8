-- uses: prepare_flights
SELECT row_id, min(row_id) OVER copies AS kept_row_id, fl_date, count(*) OVER copies AS n_copies
FROM prepare_flights
WINDOW copies AS (
    PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, crs_arr_time, arr_delay,
        crs_elapsed_time, distance, unnamed_27
)
QUALIFY row_id > kept_row_id
